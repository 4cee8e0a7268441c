"""People behind debtor keys, against a union-find over shared values."""

import os
import re
from collections import Counter, defaultdict

import pytest

from ruleweave.operators.identity import connected, people
from ruleweave.queries.contracts import resolve_duplicate_debtors

SCHEMA = "cc_deudor long, cg_rfc string, telefono string, cg_nombre string, cg_ap_paterno string, cg_ap_materno string"


def union_find(rows):
    """``{key: (smallest key of the person, number of keys)}``."""
    parent = {r[0]: r[0] for r in rows if r[0] is not None}

    def root(k):
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    holders = defaultdict(list)
    for key, tax_id, phone, *names in rows:
        if key is None:
            continue
        tax_id, *names = ((v or "").strip().lower() for v in (tax_id, *names))
        digits = re.sub("[^0-9]", "", phone or "")
        if tax_id:
            holders[tax_id].append(key)
        if len(digits) >= 10 and names[0]:
            holders[digits, *names].append(key)
    for keys in holders.values():
        for other in keys[1:]:
            a, b = sorted((root(keys[0]), root(other)))
            parent[b] = a
    sizes = Counter(map(root, parent))
    return {k: (root(k), sizes[root(k)]) for k in parent}


def found(frame):
    rows = frame.collect()
    assert len({r["cc_deudor"] for r in rows}) == len(rows)
    return {r["cc_deudor"]: (r["person_id"], r["n_keys"]) for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001"])
def test_debtors_equal_union_find(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{base}/debtors.parquet").select(*re.findall(r"(\w+) (?:long|string)", SCHEMA)).collect()]
    expected = union_find(rows)
    assert found(resolve_duplicate_debtors(spark, base)) == expected
    assert any(n > 1 for _, n in expected.values())


def test_what_links_people_and_what_does_not(spark):
    # Invented people: equal names with one phone, a missing first name, short numbers, accents, and repeated keys.
    rows = [
        (9, " ABC1 ", None, None, None, None), (4, "abc1", "55 1234 5678", "Ana", "Ruiz", None), (12, None, "(55) 1234-5678", "ANA ", "ruiz", ""),
        (1, "", "5512345678", None, "Ruiz", None), (2, "  ", "5512345678", " ", "Ruiz", None), (3, None, "123456789", "Ana", "Ruiz", None),
        (5, None, "123456789", "Ana", "Ruiz", None), (6, "é1", None, None, None, None), (7, "e1", None, None, None, None), (8, None, "5512345678", "Ana", None, "Ruiz"),
        (7, "É1", None, None, None, None), (None, "abc1", None, None, None, None),
    ]
    people_found = found(people(spark.createDataFrame(rows, SCHEMA)))
    assert people_found == union_find(rows)
    assert people_found[12] == (4, 3) and people_found[7] == (6, 2)


def test_one_phone_shared_by_thousands_and_a_long_chain(spark):
    crowd = [(k, f"own{k}", "5500000000", "Sin Nombre", None, None) for k in range(1000, 6000)]
    chain = [(k, f"link{k // 2}", f"55111{(k + 1) // 2:06d}", "Eva", None, None) for k in range(100, 300)]
    rows = crowd + chain + [(7, "own5999", None, None, None, None)]
    people_found = found(people(spark.createDataFrame(rows, SCHEMA)))
    assert people_found == union_find(rows)
    assert people_found[1000] == (7, 5001) and people_found[299] == (100, 200)


def test_nobody(spark):
    assert people(spark.createDataFrame([], SCHEMA)).count() == 0
    assert connected(spark.createDataFrame([(1, "a"), (2, "b")], "id long, value string")).count() == 0
