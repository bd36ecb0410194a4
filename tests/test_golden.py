"""A small hand-worked case through every step of the district report.

All names, ZIPs, committees and amounts are made up for the test.
"""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from donorlens.operators import contributions as contrib
from donorlens.operators import identity, profiles, report
from donorlens.sources import schemas


def _contributions(spark, rows):
    full = []
    for i, (cycle, cmte, memo, name, zip_code, amt, occ, emp) in enumerate(rows):
        rec = {f.name: None for f in schemas.CONTRIBUTIONS.fields}
        rec.update(cycle=cycle, cmte_id=cmte, memo_text=memo, name=name, zip_code=zip_code,
                   transaction_amt=None if amt is None else D(str(amt)), occupation=occ, employer=emp,
                   sub_id=i + 1, file_num=1)
        full.append(rec)
    return spark.createDataFrame(full, schemas.CONTRIBUTIONS)


GIFTS = [
    (2020, "C1", None, "DOE, JANE Q", "100011234", 100, "NURSE", "CLINIC"),
    (2020, "C00401224", "EARMARKED (C2)", "Doe, Jane", "10001", 250, "NURSE", "CLINIC"),
    (2020, "C1", None, "DOE, JANE", "10001", 50, "NURSE", None),
    (2020, "C2", None, "DOE, JANE", "10001", 50, "RN", "CLINIC"),
    (2020, "C1", None, "DOE, JANE", "10001", 25.5, "NURSE", "CLINIC"),
    (2020, "C1", None, "DOE, JANE", "10001", -20, "NURSE", "CLINIC"),
    (2020, "C00401224", "TIP", "DOE, JANE", "10001", 901, "NURSE", "CLINIC"),
    (2020, None, None, "DOE, JANE", "10001", 902, "NURSE", "CLINIC"),
    (2020, "C00401224", "PAC2020 (C2)", "DOE, JANE", "10001", 903, "NURSE", "CLINIC"),
    (2020, "C1", None, "DOE,JANE", "10001", 904, "NURSE", "CLINIC"),
    (2020, "C1", None, "DOE, JANE", "99999", 905, "NURSE", "CLINIC"),
    (2020, "C1", None, "VAN DYKE, ANN", "10001", 40, "CHEF", "CAFE"),
    (2020, "C1", None, "NIL, NED", "10001", None, None, None),
    (2018, "C1", None, "DOE, JANE", "10001", 10, "NURSE", "CLINIC"),
    (2018, "C1", None, "DOE, JANE", "10001", 20, "NURSE", "CLINIC"),
    (2018, "C1", None, "OLD, OTTO", "10001", 75, "CHEF", "CAFE"),
]


@pytest.fixture(scope="module")
def golden(spark):
    contributions = _contributions(spark, GIFTS)
    committees = spark.createDataFrame(
        [("C1", "ALPHA", 2020), ("C2", "BETA", 2020), ("C1", "ALPHA", 2018)], "cmte_id string, cmte_nm string, cycle int"
    )
    zips = spark.createDataFrame([("10001",)], "zip_code string")
    kept = contrib.with_donor_key(contrib.named_gifts(contributions, committees, zips))
    prof = profiles.donor_profile(kept, (2020,), 5)
    voter_cols = ", ".join(f"{c} string" for c in schemas.VOTERS.fieldNames())
    blank = {c: None for c in schemas.VOTERS.fieldNames()}
    voters = spark.createDataFrame(
        [
            {**blank, "rzip5": "10001", "firstname": "JANE", "lastname": "DOE", "enrollment": "DEM", "ward": "10", "voterhistory": "GE2018"},
            {**blank, "rzip5": "10001", "firstname": "Jane", "lastname": "Doe", "enrollment": "BLK", "ward": "9", "voterhistory": "GE2020"},
            {**blank, "rzip5": "10001", "firstname": "JANE", "lastname": "DOE", "voterhistory": "GE2018"},
            {**blank, "rzip5": "10001", "firstname": "ANN", "lastname": "VAN DYKE", "enrollment": "REP", "ward": "1", "voterhistory": "GE2020"},
        ],
        voter_cols,
    )
    cblank = {c: None for c in schemas.CONTACTS.fieldNames()}
    contacts = spark.createDataFrame(
        [
            {**cblank, "Zip": "10001", "FirstName": "Jane", "LastName": "Doe", "VANID": 7},
            {**cblank, "Zip": "10001", "FirstName": "jane", "LastName": "doe", "VANID": 12},
            {**cblank, "Zip": "10001-1234", "FirstName": "Ned", "LastName": "Nil", "VANID": 3},
        ],
        schemas.CONTACTS,
    )
    campaign = spark.createDataFrame(
        [("r1", None, "Jane", "Doe", "10001", D("15")), ("r2", None, "JANE", "DOE", "10001", D("10")),
         ("r3", None, "Ned", "Nil", "10001", D("60")), ("r4", None, None, "Doe", "10001", D("500"))],
        schemas.CAMPAIGN_GIFTS,
    )
    wide = report.compare_cycles(prof, (2018, 2020), 2020)
    rep = report.order_report(
        report.attach_lookups(
            wide,
            identity.consolidated_voters(voters),
            identity.consolidated_contacts(contacts),
            identity.campaign_totals(campaign),
        )
    )
    either = report.compare_cycles(prof, (2018, 2020), None)
    return {"profiles": prof, "report": rep, "either": either, "kept": kept}


def test_profiles(golden):
    got = {(r.cycle, r.donor_key): r for r in golden["profiles"].collect()}
    assert set(got) == {(2020, "10001+jane+doe"), (2020, "10001+ann+van"), (2020, "10001+ned+nil"),
                        (2018, "10001+jane+doe"), (2018, "10001+otto+old")}
    jane = got[(2020, "10001+jane+doe")]
    assert (jane.total, jane.largest, jane.number_of_donations) == (D("455.50"), D("250.00"), 6)
    assert jane.list == "$250 BETA,$100 ALPHA,$50 ALPHA,$50 BETA,$25.5 ALPHA"
    assert jane.employment == " NURSE/CLINIC, RN/CLINIC"
    ann = got[(2020, "10001+ann+van")]
    assert (ann.total, ann.number_of_donations, ann.list, ann.employment) == (D("40.00"), 1, "$40 ALPHA", " CHEF/CAFE")
    ned = got[(2020, "10001+ned+nil")]
    assert (ned.total, ned.largest, ned.number_of_donations, ned.list, ned.employment) == (None, None, 0, None, None)
    jane18 = got[(2018, "10001+jane+doe")]
    assert (jane18.total, jane18.list, jane18.employment) == (D("30.00"), "$20 ALPHA,$10 ALPHA", " NURSE/CLINIC, NURSE/CLINIC")


def test_dropped_gifts(golden):
    amounts = {r.transaction_amt for r in golden["kept"].collect()}
    for dropped in (901, 902, 903, 905):
        assert D(dropped) not in amounts
    unkeyed = [r for r in golden["kept"].collect() if r.donor_key is None]
    assert [r.transaction_amt for r in unkeyed] == [D("904.00")]


def test_report(golden):
    rows = golden["report"].collect()
    assert [r.donor_key for r in rows] == ["10001+ned+nil", "10001+jane+doe", "10001+ann+van"]
    ned, jane, ann = rows
    assert (ned.total_2018, ned.total_2020, ned.enrollment, ned.VANID, ned.total_to_candidate) == (None, None, None, None, D("60.00"))
    assert ned.number_of_donations_2020 == 0 and ned.number_of_donations_2018 is None
    assert (jane.total_2018, jane.total_2020, jane.enrollment, jane.ward) == (D("30.00"), D("455.50"), "DEM", "9")
    assert (jane.voterhistory, jane.VANID, jane.total_to_candidate) == ("GE2018,GE2020", 12, D("25.00"))
    assert (ann.total_2020, ann.enrollment, ann.voter_key, ann.total_to_candidate) == (D("40.00"), None, None, None)
    assert len(golden["report"].columns) == 57


def test_either_cycle_adds_2018_only_donor(golden):
    keys = {r.donor_key for r in golden["either"].collect()}
    assert keys == {"10001+ned+nil", "10001+jane+doe", "10001+ann+van", "10001+otto+old"}
    otto = [r for r in golden["either"].collect() if r.donor_key == "10001+otto+old"][0]
    assert otto.total_2020 is None and otto.number_of_donations_2020 is None and otto.total_2018 == D("75.00")
