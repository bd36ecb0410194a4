"""Connected components of linked contacts, and matching beyond the exact key.

Names, e-mails and ids are made up for the test.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from donorlens.operators import linking
from donorlens.plans import people


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = [f"k{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    edges += [(f"k{i:03d}", f"k{i + 1:03d}") for i in range(40, 70)]  # a long chain
    nd = spark.createDataFrame([(n,) for n in nodes], "id string")
    ed = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.component for r in linking.connected_components(nd, ed).collect()}
    assert got == union_find(nodes, edges)


def test_contact_links_by_email_and_voter_id(spark):
    cols = "VANID bigint, FirstName string, LastName string, Zip string, PreferredEmail string, VoterVANID string"
    rows = [
        (1, "Ann", "Lee", "10001", "ann@example.org", None),
        (2, "Anne", "Lee", "10001", " ANN@example.org ", "v9"),
        (3, "A", "Lee", "10002", None, "v9"),
        (4, "Bo", "Ray", "10003", "", None),
        (5, "Cy", "Fox", "10004", "", None),
        (6, None, "Nil", "10005", "ann@example.org", None),
    ]
    df = spark.createDataFrame(rows, cols)
    for c in ("Address", "City", "State", "Zip4", "CountryCode", "PreferredPhone", "Support_CANDIDATE",
              "Volunteer_Ask", "Donor", "MonthlyDonor", "CountyName", "PrecinctName", "Notes"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    got = {r.contact_key: (r.component_key, r.component_size) for r in people.contact_link_components(df).collect()}
    assert got == {
        "10001+ann+lee": ("10001+ann+lee", 3),
        "10001+anne+lee": ("10001+ann+lee", 3),
        "10002+a+lee": ("10001+ann+lee", 3),
        "10003+bo+ray": ("10003+bo+ray", 1),
        "10004+cy+fox": ("10004+cy+fox", 1),
    }


def test_identity_matching_beyond_the_exact_key(spark, small_dir):
    from donorlens.sources import schemas

    def table(schema, rows):
        blank = {f: None for f in schema.fieldNames()}
        return spark.createDataFrame([{**blank, **r} for r in rows], schema)

    contributions = table(schemas.CONTRIBUTIONS, [
        {"name": "VAN DYKE, ANN", "zip_code": "100011234", "cycle": 2020, "sub_id": 1, "file_num": 1},
        {"name": "DOE, JOHN JR", "zip_code": "10001", "cycle": 2020, "sub_id": 2, "file_num": 1},
        {"name": "MÜLLER, EVA", "zip_code": "10002", "cycle": 2020, "sub_id": 3, "file_num": 1},
        {"name": "SMITH, KATE", "zip_code": "10003", "cycle": 2020, "sub_id": 4, "file_num": 1},
    ])
    voters = table(schemas.VOTERS, [
        {"rzip5": "10001", "firstname": "ANN", "lastname": "VAN DYKE", "sboeid": "v1"},
        {"rzip5": "10001", "firstname": "JOHN", "lastname": "DOE", "sboeid": "v2"},
        {"rzip5": "10002", "firstname": "EVA", "lastname": "MULLER", "sboeid": "v3"},
        {"rzip5": "10003", "firstname": "KATE", "lastname": "SMYTH", "sboeid": "v4"},
        {"rzip5": "10003", "firstname": "KATE", "lastname": "JONES", "sboeid": "v5"},
    ])
    contacts = table(schemas.CONTACTS, [{"Zip": "10001-1234", "FirstName": "Ann", "LastName": "Van Dyke", "VANID": 9}])
    gifts = table(schemas.CAMPAIGN_GIFTS, [])
    got = {(r.donor_key, r.row_id): r.method for r in people.donor_identity_matches(contributions, voters, contacts, gifts).collect()}
    assert got[("10001+ann+van", "v1")] == "normalized"
    assert got[("10001+ann+van", "9")] == "normalized"
    assert got[("10001+john+doe", "v2")] == "exact"
    assert got[("10002+eva+müller", "v3")] == "normalized"
    assert got[("10003+kate+smith", "v4")] == "fuzzy"
    assert ("10003+kate+smith", "v5") not in got


def _edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        prev, row[0] = row[0], i
        for j, cb in enumerate(b, 1):
            prev, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, prev + (ca != cb))
    return row[-1]


def test_near_matches_equal_brute_force(spark):
    # Short names over a two-letter alphabet, so that edits, transpositions,
    # leading parts, empty and missing names all occur; none are real people.
    rng = random.Random(11)
    firsts = ["", "j", "jo", "jon", "ja", "jab", None]

    def person_rows(n):
        rows = []
        for _ in range(n):
            zip5 = rng.choice(["10001", "10002", None])
            first = rng.choice(firsts)
            last = rng.choice([None, ""] + ["".join(rng.choice("ab") for _ in range(rng.randint(1, 4))) for _ in range(6)])
            person = None if zip5 is None or first is None or last is None else f"{zip5}+{first}+{last}"
            rows.append((zip5, first, last, person))
        return rows

    donor_rows = [(f"d{i}", *row) for i, row in enumerate(person_rows(60))]
    record_rows = [(rng.choice(["voters", "contacts"]), str(i), f"r{i}", *row) for i, row in enumerate(person_rows(60))]
    donors = spark.createDataFrame(
        donor_rows, "donor_key string, zip5 string, first_n string, last_n string, person string"
    ).where(F.col("person").isNotNull())
    records = spark.createDataFrame(
        record_rows, "source string, row_id string, record_key string, zip5 string, first_n string, last_n string, person string"
    ).where(F.col("person").isNotNull())

    def leading_part(a, b):
        return a != "" and b.startswith(a)

    expected = set()
    for dk, dz, dfirst, dlast, dp in donor_rows:
        for src, rid, rk, rz, rfirst, rlast, rp in record_rows:
            if dp is None or rp is None:
                continue
            if dp == rp:
                expected.add((dk, src, rid, rk, "normalized", 0))
            elif dz == rz and _edit_distance(dlast, rlast) <= 1 and (
                dfirst == rfirst or leading_part(dfirst, rfirst) or leading_part(rfirst, dfirst)
            ):
                expected.add((dk, src, rid, rk, "fuzzy", _edit_distance(dlast, rlast)))
    got = {tuple(r) for r in linking.match_people(donors, records).collect()}
    assert got == expected
    assert any(m[4] == "fuzzy" for m in expected)


def test_names_without_comma_and_short_surnames_match(spark):
    # Made-up donors and voters.
    donors = [("10001", n) for n in ("DO, LINH", "DOE,JANE", "MARY FOX", "LEE, ANN")]
    voters = [(str(i), "10001", f, l) for i, (f, l) in enumerate([("Linh", "Do"), ("Jane", "Doe"), ("Mary", "Fox"), ("Ann", "Lee")])]
    given = spark.createDataFrame(donors, "zip_code string, name string")
    listed = spark.createDataFrame(voters, "sboeid string, rzip5 string, firstname string, lastname string")
    contacts = spark.createDataFrame([], "VANID long, Zip string, FirstName string, LastName string")
    gifts = spark.createDataFrame([], "Receipt_ID string, Donor_ZIP string, Donor_First_Name string, Donor_Last_Name string")
    found = people.donor_identity_matches(given, listed, contacts, gifts)
    assert {r.row_id for r in found.collect()} == {"0", "1", "2", "3"}


def test_matching_gathers_no_people_in_one_place(spark, mid_dir):
    # Size estimates don't see how many keys a name becomes, so only the list of ZIP codes may be broadcast.
    plan = people.build_donor_identity_matching(spark, mid_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert {re.sub("#.*", "", key) for key in re.findall(r"BroadcastHashJoin \[(.*?)\]", plan)} <= {"zip5"}
