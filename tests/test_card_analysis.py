"""Typing slips, suspicion, rate shifts, returning cards and stored tables, against plain versions.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paysift.operators.frequent_names import frequent_names, top_names
from paysift.operators.near_numbers import near_numbers, shortened
from paysift.operators.rate_shifts import best_cuts, rejection_rate_shifts
from paysift.operators.returning_cards import renew_weeks, returning_cards
from paysift.operators.suspicion import pairs_by_card, suspicion_scores, terminal_scores, with_card_scores
from paysift.operators.verdict_cube import verdict_cube
from paysift.plans import common, log_jobs
from paysift.sources.card_store import card_range, lines_of_card, write_by_card


def slip_between(a: str, b: str) -> str | None:
    if len(a) == len(b):
        places = [i for i in range(len(a)) if a[i] != b[i]]
        if len(places) == 1:
            return "wrong"
        turned = len(places) == 2 and places[1] == places[0] + 1 and a[places[0]] == b[places[1]] and a[places[1]] == b[places[0]]
        return "swapped" if turned else None
    longer, shorter, slip = (b, a, "missing") if len(a) < len(b) else (a, b, "extra")
    return slip if any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))) else None


def test_near_numbers_equal_edit_distance(spark):
    pick = random.Random(3)
    numbers = ["", "1", "é1", "1é", "aab", "ab", " 12", "12"] + ["".join(pick.choices("123", k=pick.randint(3, 6))) for _ in range(120)]
    frame = spark.createDataFrame([(n,) for n in [*numbers, None]], "number STRING")
    found = {tuple(r) for r in near_numbers(frame, frame).collect()}
    assert found == {(a, b, slip) for a in numbers for b in numbers if a != b and (slip := slip_between(a, b))}


def test_near_numbers_meet_by_one_key_more_than_characters(spark):
    frame = spark.createDataFrame([("1é2",), ("",)], "number STRING")
    assert [r[0] for r in frame.select(shortened("number")).collect()] == [["1é2", "é2", "12", "1é"], [""]]


@pytest.fixture(scope="module")
def used(spark):
    pick = random.Random(5)
    rows = [(str(pick.randrange(40)), "hub" if pick.random() < 0.4 else f"t{pick.randrange(12)}") for _ in range(600)]
    rows = [(c, t, pick.choice(["False", "false", "True", "None"]) if int(c) > 9 else "True") for c, t in rows]
    return rows + [(None, "hub", "False"), ("1", None, "False"), ("alone", "own", "False")]


def test_suspicion_solves_the_two_rules(spark, used):
    judged = [(c, t, v.lower() == "false") for c, t, v in used if c and t and v != "None"]
    cards, terminals = sorted({c for c, *_ in judged}), sorted({t for _, t, _ in judged})
    n, refused = np.zeros((len(cards), len(terminals))), np.zeros(len(cards))
    for c, t, bad in judged:
        n[cards.index(c), terminals.index(t)] += 1
        refused[cards.index(c)] += bad
    lines = n.sum(axis=1)
    at, near = (n / n.sum(axis=0)).T, n / lines[:, None]
    exact = np.linalg.solve(np.eye(len(cards)) - near @ at / 2, refused / lines / 2)
    want = {("card", c): s for c, s in zip(cards, exact)} | {("terminal", t): s for t, s in zip(terminals, at @ exact)}
    found = suspicion_scores(spark.createDataFrame(used, "number STRING, ID STRING, IsLegit STRING")).collect()
    assert {(r.kind, r.id): r.score for r in found} == pytest.approx(want, rel=1e-4)


def test_suspicion_without_refusals_is_zero(spark):
    calm = spark.createDataFrame([("1", "a", "True"), ("2", "a", "True")], "number STRING, ID STRING, IsLegit STRING")
    assert {r.score for r in suspicion_scores(calm).collect()} == {0.0}
    assert suspicion_scores(calm.limit(0)).count() == 0


def test_suspicion_shuffles_only_sums_per_terminal(spark, used):
    pairs = pairs_by_card(spark.createDataFrame(used, "number STRING, ID STRING, IsLegit STRING").where("number IS NOT NULL AND ID IS NOT NULL"))
    pairs.count()
    terminals = F.broadcast(spark.createDataFrame([("hub", 0.5)], "ID STRING, at DOUBLE"))
    step = terminal_scores(with_card_scores(pairs, terminals))
    step.count()
    plan = step._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    pairs.unpersist()
    assert plan.count("Exchange hashpartitioning") == 1 and "Exchange hashpartitioning(ID" in plan


def cost(n: list[int], r: list[int]) -> float:
    total, bad = sum(n), sum(r)
    return -sum(x * np.log(x / total) for x in (bad, total - bad) if x)


def test_cuts_are_the_best_of_all(spark):
    pick = random.Random(8)
    for _ in range(20):
        n = [pick.randint(1, 30) for _ in range(8)]
        r = [pick.choice([0, x // 2, x]) for x in n]
        every = [[0, *c] for k in range(8) for c in combinations(range(1, 8), k)]
        value = lambda cuts: sum(cost(n[a:b], r[a:b]) + 5 for a, b in zip(cuts, [*cuts[1:], 8]))
        assert value(best_cuts(np.array(n), np.array(r), 5)) == pytest.approx(min(map(value, every)))


def test_planted_shift_is_found(spark):
    day = lambda k: dt.date(2025, 3, 3) + dt.timedelta(k)
    rows = [("m", day(k), str(i >= (2 if k < 10 else 15))) for k in range(20) for i in range(20)]
    rows += [("calm", day(k), str(i > 1)) for k in range(20) for i in range(20)] + [(None, day(1), "False"), ("m", None, "False")]
    found = rejection_rate_shifts(spark.createDataFrame(rows, "ID STRING, day DATE, IsLegit STRING"))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("calm", day(0), day(19), 400, 40, 0.1),
        ("m", day(0), day(9), 200, 20, 0.1),
        ("m", day(10), day(19), 200, 150, 0.75),
    ]


def test_returning_cards_from_renewed_weeks(spark, scratch):
    monday = dt.date(2025, 3, 3)
    rows = [(monday + dt.timedelta(7 * w + i % 7), str(i + 500 * w)) for w in range(3) for i in range(900)]
    lines = spark.createDataFrame([*rows, (monday, None), (None, "1")], "day DATE, number STRING")
    path = f"{scratch}/weeks"
    renew_weeks(spark, lines.where("day IS NULL OR day < '2025-03-12'"), path)
    renew_weeks(spark, lines.where("day >= '2025-03-12'"), path)
    sketches = renew_weeks(spark, lines, path)  # lines that were added before change nothing
    weeks = [monday + dt.timedelta(7 * w) for w in range(3)]
    assert sorted(tuple(r) for r in returning_cards(sketches).collect()) == [
        (weeks[0], weeks[1], 900, 400), (weeks[0], weeks[2], 900, 0), (weeks[1], weeks[2], 900, 400),
    ]


def test_returning_cards_stay_within_the_stated_error(spark, scratch):
    numbers = spark.range(300_000).select(F.col("id").cast("string").alias("number"), F.expr("DATE '2025-03-03' + CAST(id DIV 200000 * 7 AS INT)").alias("day"))
    again = spark.range(100_000).select(F.col("id").cast("string").alias("number"), F.expr("DATE '2025-03-10'").alias("day"))
    (row,) = returning_cards(renew_weeks(spark, numbers.unionByName(again), f"{scratch}/weeks")).collect()
    assert abs(row.n_cards - 200_000) < 6_000 and abs(row.n_returned - 100_000) < 6_000
    assert spark.read.parquet(f"{scratch}/weeks").agg(F.max(F.length("cards"))).first()[0] < 1_000_000


def test_frequent_names_stay_within_their_error(spark, scratch):
    # 60,000 names in three days, more than a summary tracks; name k is rejected about 20,000 / k times
    ids = spark.range(600_000).select((F.col("id") % 3).alias("d"), F.floor(60_000 ** F.rand(1)).cast("string").alias("name"))
    lines = ids.select(F.date_add(F.lit("2025-03-03").cast("date"), F.col("d").cast("int")).alias("day"), "name", F.lit("False").alias("IsLegit"))
    lines.write.parquet(f"{scratch}/lines")
    lines = spark.read.parquet(f"{scratch}/lines")
    exact = {r.name: r["count"] for r in lines.where("day <= '2025-03-04'").groupBy("name").count().collect()}
    found = top_names(frequent_names(lines), "2025-03-03", "2025-03-04", 50).collect()
    assert len(found) == 50 and all(abs(r.n_rejected - exact[r.name]) <= r.max_error < 200 for r in found)
    assert found[0].name == max(exact, key=exact.get)
    assert top_names(frequent_names(lines), "2030-01-01", "2030-01-02", 5).count() == 0


def test_cube_keeps_every_line_at_every_level(spark, odd_dir):
    lines = common.enriched_log(spark, odd_dir)
    sums = verdict_cube(lines, min_count=1).groupBy("level").agg(F.sum("n").alias("n")).collect()
    assert len(sums) == 16 and {r.n for r in sums} == {lines.where("day IS NOT NULL").count()}


def test_a_card_is_found_in_few_row_groups(spark, small_dir, scratch):
    lines = common.enriched_log(spark, small_dir)
    many = lines.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(40)))).withColumn("line_id", F.col("line_id") * 40 + F.col("copy")).drop("copy")
    stored = write_by_card(many, f"{scratch}/log", files=32, row_group_bytes=1 << 16)
    number = lines.groupBy("number").count().where("number IS NOT NULL").orderBy("count", "number").first().number
    found = lines_of_card(spark, stored, number)
    assert found.columns == lines.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, many.where(F.col("number") == number).collect()))
    place, inside, groups = spark.range(1).select(card_range(F.lit(number))).first()[0], 0, 0
    for file in stored.inputFiles():
        parquet = pq.ParquetFile(file.removeprefix("file://"))
        column = parquet.schema_arrow.get_field_index("card_range")
        for k in range(parquet.num_row_groups):
            bounds = parquet.metadata.row_group(k).column(column).statistics
            groups, inside = groups + 1, inside + (bounds.min <= place <= bounds.max)
    assert groups >= 32 and inside <= groups / 2


@pytest.mark.parametrize("job", [log_jobs.daily_summary_job, log_jobs.publish_daily_summary_job, log_jobs.compact_log_job, log_jobs.repair_log_job])
def test_jobs_replace_what_they_stored(spark, odd_dir, scratch, job):
    first, again = (sorted(map(str, job(spark, odd_dir, out=f"{scratch}/out").collect())) for _ in range(2))
    assert first == again


def test_restated_days(spark, odd_dir, scratch):
    out = f"{scratch}/summary"
    changed = {r.day: r for r in log_jobs.restate_summary_job(spark, odd_dir, out=out).collect()}
    full = {r.day: r for r in log_jobs.daily_summary_job(spark, odd_dir).collect()}
    assert {r.day: r for r in log_jobs.stored_summary(spark, out).collect()} == full
    assert changed and all(r.new_total == full[d].n_total and (r.old_total or 0) <= r.new_total for d, r in changed.items())
    assert all((r.old_total is None) == (r.card_changed is None) for r in changed.values())
    assert log_jobs.restate_summary_job(spark, odd_dir, out=out).count() == 0


def test_pages_from_a_stored_summary(spark, odd_dir, scratch):
    log_jobs.daily_summary_job(spark, odd_dir, out=f"{scratch}/summary")
    pages = log_jobs.dashboard_pages_job(spark, "no such folder", stored=f"{scratch}/summary")
    assert sorted(map(str, pages.collect())) == sorted(map(str, log_jobs.dashboard_pages_job(spark, odd_dir).collect()))


def test_history_of_a_card_holds_all_its_records(spark, odd_dir):
    found = log_jobs.card_history_job(spark, odd_dir)
    by_source = {r.source: r["count"] for r in found.groupBy("source").count().collect()}
    worst = log_jobs.top_rejected_cards_job(spark, odd_dir, 3).where("number IS NOT NULL").orderBy("rank").collect()[1].number
    assert by_source["log"] == common.log_lines(spark, odd_dir).where(F.col("number") == worst).count()
    assert log_jobs.card_history_job(spark, odd_dir, "no such card").count() == 0
