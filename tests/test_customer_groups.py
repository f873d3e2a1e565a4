"""Customer scores, people with several ids and the wide sales table on small hand-written rows."""

import datetime as dt
import random
import unicodedata

from pyspark.sql import functions as F

from starloom.operators import identities, scoring
from starloom.plans import jobs
from starloom.schemas import STAGED_SCHEMAS, WAREHOUSE_SCHEMAS
from starloom.sources.store import TableStore

D = dt.date
MASTER = "customer_id long, first_name string, last_name string, birth_date date"


def within_one(a, b):
    """Whether two texts differ by at most one character inserted, dropped or replaced."""
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[start + (len(a) == len(b)) :] == b[start + 1 :]


def plain_identities(people):
    names = {}
    for number, first, last, born in people:
        parts = [" ".join(unicodedata.normalize("NFC", (x or "").lower()).split()) for x in (first, last)]
        names[number] = (born, " ".join(parts)) if born and all(parts) else None
    person = {number: number for number in names}
    changed = True
    while changed:
        changed = False
        for a in names:
            for b in names:
                if names[a] and names[b] and names[a][0] == names[b][0] and within_one(names[a][1], names[b][1]) and person[b] > person[a]:
                    person[b], changed = person[a], True
    return {(n, p, list(person.values()).count(p)) for n, p in person.items()}


def test_people_equal_a_comparison_of_all_pairs(spark):
    # All names are made up for the test; most share one birth date.
    draw = random.Random(5)
    people = [(k, "".join(draw.choices("abé", k=draw.randint(1, 4))), "".join(draw.choices("xy", k=draw.randint(1, 5))), D(1980, 1, 1 + (k % 7 == 0))) for k in range(90)]
    people += [
        (100, "Zoé", "Lee", D(1990, 5, 5)), (101, " ZOÉ\t", "lee ", D(1990, 5, 5)), (102, "Zo", "Lee", D(1990, 5, 5)), (103, "oZ", "Lee", D(1990, 5, 5)),
        (104, "Zoé", "Lee", D(1990, 5, 6)), (105, "Zoé", "Lee", None), (106, "Zoé", " \t", D(1990, 5, 5)), (107, None, "Lee", D(1990, 5, 5)), (99, "zoe", "van  lee", D(1990, 5, 5)),
    ]
    got = identities.customer_identities(spark.createDataFrame(people, MASTER))
    assert {tuple(r) for r in got.collect()} == plain_identities(people)
    assert identities.customer_identities(spark.createDataFrame([], MASTER)).collect() == []


def test_scores_equal_a_plain_count_of_lower_customers(spark):
    draw = random.Random(3)
    amounts = [0.0, 0.0, 0.0, -5.25, None] + [round(draw.choice([1, 100, 1e7]) * draw.random(), 2) for _ in range(40)]
    lines = [("O%d" % (k % 9), "P", k // 2, None if k % 11 == 0 else D(2024, 1, 1 + k % 28), None, None, a, 1, a) for k, a in enumerate(amounts)]
    lines += [lines[7], (None, "P", 3, None, None, None, 1.0, 1, 1.0), ("O1", "P", None, D(2030, 1, 1), None, None, 9.0, 1, 9.0)]
    got = [tuple(r) for r in scoring.customer_value_scores(spark.createDataFrame(lines, WAREHOUSE_SCHEMAS["fact_sales"])).collect()]
    assert len(got) == 23
    for r in got:
        own = [x for x in lines if x[2] == r[0]]
        assert r[1:3] == (max((x[3] for x in own if x[3]), default=None), len({x[0] for x in own if x[0]}))
        assert r[3] == round(sum(x[6] or 0 for x in own), 2)
        for value, score in ((1, 4), (2, 5), (3, 6)):
            lower = sum((x[value] or D.min if value == 1 else x[value]) < (r[value] or D.min if value == 1 else r[value]) for x in got)
            assert r[score] == 1 + 5 * lower // len(got)
    assert scoring.customer_value_scores(spark.createDataFrame([], WAREHOUSE_SCHEMAS["fact_sales"])).collect() == []


def test_one_month_of_the_wide_table_is_read_alone(spark, scratch_dir):
    store = TableStore(spark, scratch_dir, "wide_case")
    for name, schema in STAGED_SCHEMAS.items():
        store.declare(name, schema)
    assert jobs.store_wide_sales(store).collect() == []
    line = lambda order, day: (order, "P", 1, day, None, None, 5.0, 1, 5.0)
    lines = [line("A", D(2024, 1, 5)), line("A", D(2024, 1, 5)), line("B", D(2024, 2, 1)), line("C", None)]
    store.replace("crm_sales_details", spark.createDataFrame(lines, STAGED_SCHEMAS["crm_sales_details"]))
    for _ in range(2):
        assert sorted(r["order_number"] for r in jobs.store_wide_sales(store).collect()) == ["A", "A", "B", "C"]
    stored = store.table("sales_wide")
    assert stored.where("order_month is null").select("order_number").first()[0] == "C"
    january = stored.where(F.col("order_month") == D(2024, 1, 1))
    assert january.count() == 2 and all("order_month=2024-01-01" in f for f in january.select(F.input_file_name()).distinct().toPandas().iloc[:, 0])
