"""Hand-written rows for the rule tests. All rows are invented for the tests.

An empty CSV field stands for NULL.
"""

from __future__ import annotations

import csv
import io

REGISTRY_CSV = """seq,name,number,CVC,expire
1,Ada,0001,007,01/30
2,Bo,0002,222,02/30
3,Cy,0002,333,03/30
4,Di,0004,,04/30
5,Ed,0005,555,01/01
6,Flo,,666,06/30
"""

# Payments with their expected verdicts (the last two columns).
VERDICTS_CSV = """seq,date,ID,country,name,number,CVC,expire,IsLegit,reason
1,2022/12/13 00:00:00,m1,FRA,Ada,0001,007,01/30,True,Card accepted
2,2022/12/13 11:59:59,m1,FRA,Ada,0001,7,01/30,False,False Card
3,2022/12/13 12:00:00,m1,RUS,Ada,9999,007,01/30,False,Forbidden Country
4,2022/12/13 13:00:00,m1,FRA,Cy,0002,333,03/30,False,False Card
5,2022/12/13 23:59:59,m1,BLR,Bo,0002,222,02/30,True,Card accepted
6,2022/12/14 08:00:00,m2,,Ed,0005,555,01/01,True,Card accepted
7,2022/12/14 09:00:00,m2,rus,Di,0004,,04/30,True,Card accepted
8,2022/12/16 10:00:00,m2,FRA,Flo,,666,06/30,False,False Card
9,2022/12/16 11:00:00,m2,BEL,Bo,0002,222,02/30,False,Forbidden Country
10,2022/12/16 12:00:00,m2,FRA,ada,0001,007,01/30,False,False Card
11,2022/12/16 13:00:00,m2,FRA,Ed,0005,555,02/01,False,False Card
12,2022/12/17 14:00:00,m2,FRA,,8888,,,False,False Card
"""

# Expected daily summary of those verdicts. On 12-14 the card fields are
# empty strings (no rejection); on 12-17 the top name is NULL.
SUMMARY_ROWS = [
    ("2022-12-13", 5, 2, 3, "Ada", "0001", "007", "01/30"),
    ("2022-12-14", 2, 2, 0, "", "", "", ""),
    ("2022-12-16", 4, 0, 4, "Bo", "0002", "222", "02/30"),
    ("2022-12-17", 1, 0, 1, None, "8888", None, None),
]


def read_rows(text: str) -> list[dict]:
    rows = list(csv.DictReader(io.StringIO(text)))
    return [{k: (v if v != "" else None) for k, v in r.items()} for r in rows]
