"""Donors who moved, on hand-made registrations and gifts."""

from __future__ import annotations

import datetime
from decimal import Decimal

from donorlens.operators import moves

VOTERS = "rzip5 string, firstname string, lastname string, prevaddress string, reasoncode string"
GIFTS = "donor_key string, transaction_dt date, transaction_amt decimal(18,2)"


def test_moved_donors(spark):
    """All people, addresses and gifts are made up for the test."""
    voters = [
        ("20002", "ANN", "OAK", "1 ELM ST TOWN NY 10001", None), ("30003", "Ann", "Oak", "2 ELM ST TOWN NY 20002-1234", None),
        ("10001", "BOB", "ASH", None, "MOVED"), ("20002", "BOB", "ASH", None, None),
        ("10001", "CY", "FIR", None, "NCOA"), ("20002", "CY", "FIR", None, None), ("30003", "CY", "FIR", None, None),
        ("10001", "DEE", "BOX", None, None), ("20002", "DEE", "BOX", None, None),
        ("20002", "EVE", "YEW", "3 ELM ST TOWN NY 20002", None), (None, "FAY", "BAY", "NY 10001", None), ("20002", None, "BAY", "NY 10001", "MOVED"),
    ]
    day = datetime.date
    gifts = [(f"{z}+{n}", d, Decimal(5)) for n in ("bob+ash", "cy+fir", "dee+box", "eve+yew") for z, d in (("10001", day(2018, 1, 2)), ("20002", day(2020, 3, 4)))]
    gifts += [("10001+ann+oak", day(2017, 1, 1), Decimal(7)), ("30003+ann+oak", day(2020, 1, 1), Decimal(9)), ("30003+ann+oak", None, None), (None, None, Decimal(1))]
    got = moves.moved_donors(spark.createDataFrame(gifts, GIFTS), spark.createDataFrame(voters * 2, VOTERS)).collect()
    assert sorted(tuple(r) for r in got) == [
        ("20002+bob+ash", ["10001+bob+ash"], 2, Decimal(10), day(2018, 1, 2), day(2020, 3, 4)),
        ("30003+ann+oak", ["10001+ann+oak"], 3, Decimal(16), day(2017, 1, 1), day(2020, 1, 1)),
    ]
