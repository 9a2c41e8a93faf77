"""Stacking card CSV files by column name."""

from __future__ import annotations

import os

from paysift.sources.registry import union_card_files

# Made-up card files. The second file orders its columns differently and
# lacks the expire column; names carry a quoted comma and blanks.
FILE_A = 'name,number,CVC,expire\nAda,0001,007,01/30\n"Doe, Jo",0002,,02/30\n Bo ,0003,"",03/30\n'
FILE_B = "CVC,number,name\n222,0004,Cy\n333,0001,Ada\n"


def test_files_stack_by_name_in_file_order(spark, scratch):
    os.makedirs(f"{scratch}/cards")
    with open(f"{scratch}/cards/a.csv", "w") as f:
        f.write(FILE_A)
    with open(f"{scratch}/cards/b.csv", "w") as f:
        f.write(FILE_B)
    rows = union_card_files(spark, f"{scratch}/cards/*.csv").orderBy("reg_seq").collect()
    got = [(r["reg_seq"], os.path.basename(r["src_file"]), r["name"], r["number"], r["CVC"], r["expire"]) for r in rows]
    assert got == [
        (0, "a.csv", "Ada", "0001", "007", "01/30"),
        (1, "a.csv", "Doe, Jo", "0002", None, "02/30"),
        (2, "a.csv", " Bo ", "0003", "", "03/30"),
        (3, "b.csv", "Cy", "0004", "222", None),
        (4, "b.csv", "Ada", "0001", "333", None),
    ]


def test_csv_log_round_trip(spark, scratch):
    from paysift.schemas import VERDICT_FIELDS
    from paysift.sources.log import write_log_table

    # Made-up log lines: a comma inside a name, blanks, NULL and the text None.
    rows = [
        (1, "2025/03/03 01:02:03", "t", "FRA", "Doe, Jo", "0001", "007", "01/30", "True", "Card accepted"),
        (2, "2025/03/03 02:00:00", "t", " RUS", None, "None", "", "3/27", "False", "Forbidden Country"),
        (3, "2025/02/30 02:00:00", "t", "FRA", " A ", "0002", "7", "01/30", "None", "False Card"),
    ]
    schema = "line_id BIGINT, " + ", ".join(f"{f} STRING" for f in VERDICT_FIELDS)
    lines = spark.createDataFrame(rows, schema)
    back = write_log_table(lines, f"{scratch}/log", fmt="csv")
    got = sorted(tuple(r[c] for c in ["line_id", *VERDICT_FIELDS]) for r in back.collect())
    assert got == sorted(rows)
    days = {r["line_id"]: r["day"] for r in back.collect()}
    assert days[3] is None and str(days[1]) == "2025-03-03"


def test_wide_files_and_quoted_line_breaks(spark, scratch):
    # A made-up file whose card fields lie in columns 17 to 20, with a line break in a name.
    extra = ",".join(f"x{i}" for i in range(16))
    os.makedirs(f"{scratch}/wide")
    with open(f"{scratch}/wide/a.csv", "w") as f:
        f.write(f'{extra},name,number,CVC,expire\n{extra},"Ada\nLo",0001,007,01/30\n{extra},Bo,0002,008,02/30\n')
    rows = union_card_files(spark, f"{scratch}/wide/*.csv").orderBy("reg_seq").collect()
    got = [(r["reg_seq"], r["name"], r["number"], r["CVC"], r["expire"]) for r in rows]
    assert got == [(0, "Ada\nLo", "0001", "007", "01/30"), (1, "Bo", "0002", "008", "02/30")]


def test_rows_stay_when_split_settings_change_before_use(spark, scratch):
    os.makedirs(f"{scratch}/large")
    with open(f"{scratch}/large/a.csv", "w") as f:
        f.write("name,number,CVC,expire\n" + "".join(f"Holder of a made-up card,{i:016d},007,01/30\n" for i in range(400_000)))
    stacked = union_card_files(spark, f"{scratch}/large/*.csv")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        found = stacked.selectExpr("count(*) n", "count(distinct reg_seq) d", "max(reg_seq) last").first()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert tuple(found) == (400_000, 400_000, 399_999)


def test_text_log_keeps_quotes_as_text(spark, scratch):
    from paysift.sources.log import read_text_log

    # Made-up log lines; the first name opens with a quote that is never closed.
    os.makedirs(f"{scratch}/log")
    line = "2025/03/03 01:02:03,t,FRA,{},0001,007,01/30,True,Card accepted\n"
    with open(f"{scratch}/log/log.csv", "w") as f:
        f.write(line.format('"Ada') + line.format("Bo"))
    rows = read_text_log(spark, f"{scratch}/log").orderBy("line_id").collect()
    assert [(r["name"], r["reason"]) for r in rows] == [('"Ada', "Card accepted"), ("Bo", "Card accepted")]
