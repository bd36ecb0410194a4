"""Declared schemas of the input tables and of the donor report.

Reading with declared schemas keeps ZIP codes and FIPS codes as text (leading
zeros survive) and fixes money as ``decimal(18,2)`` so sums stay exact.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)

# A point on the globe in degrees.
LON_LAT = StructType([StructField("lon", DoubleType()), StructField("lat", DoubleType())])

# Region geometry: parts (polygons), then rings (shell first, holes after), then
# vertices.  The last vertex of a ring joins back to the first.
GEO = ArrayType(ArrayType(ArrayType(LON_LAT)))


def _strings(names):
    return [StructField(n, StringType()) for n in names]


DISTRICTS = StructType(
    _strings(["geo_id", "state_fips_code", "district_fips_code"])
    + [StructField("district_geom", GEO)]
)

ZIP_AREAS = StructType([StructField("zip_code", StringType()), StructField("zip_code_geom", GEO)])

COMMITTEES = StructType(
    _strings(["cmte_id", "cmte_nm", "cmte_tp", "cmte_pty_affiliation", "cmte_st"])
    + [StructField("cycle", IntegerType())]
)

# The 21 columns of an individual contribution file, in filed order.
FILED_CONTRIBUTIONS = StructType(
    _strings(
        [
            "cmte_id",
            "amndt_ind",
            "rpt_tp",
            "transaction_pgi",
            "image_num",
            "transaction_tp",
            "entity_tp",
            "name",
            "city",
            "state",
            "zip_code",
            "employer",
            "occupation",
        ]
    )
    + [
        StructField("transaction_dt", DateType()),
        StructField("transaction_amt", MONEY),
    ]
    + _strings(["other_id", "tran_id"])
    + [StructField("file_num", LongType())]
    + _strings(["memo_cd", "memo_text"])
    + [StructField("sub_id", LongType())]
)

# Contributions of several cycles stacked in one table, tagged by cycle.
CONTRIBUTIONS = StructType(FILED_CONTRIBUTIONS.fields + [StructField("cycle", IntegerType())])

# Columns of a contribution file that the report cannot do without.
CONTRIBUTION_REQUIRED = (
    "cmte_id",
    "name",
    "zip_code",
    "transaction_amt",
    "memo_text",
    "employer",
    "occupation",
)

VOTER_KEY_PARTS = ("rzip5", "firstname", "lastname")

# Voter attributes that are collapsed per person with a column-wise maximum.
VOTER_ATTRIBUTES = (
    "enrollment",
    "otherparty",
    "countycode",
    "ed",
    "ld",
    "towncity",
    "ward",
    "cd",
    "sd",
    "ad",
    "lastvoteddate",
    "prevyearvoted",
    "prevcounty",
    "prevaddress",
    "prevname",
    "countyvrnumber",
    "regdate",
    "vrsource",
    "idrequired",
    "idmet",
    "status",
    "reasoncode",
    "inact_date",
    "purge_date",
    "sboeid",
)

VOTERS = StructType(_strings(list(VOTER_KEY_PARTS) + list(VOTER_ATTRIBUTES) + ["voterhistory"]))

CONTACT_KEY_PARTS = ("Zip", "FirstName", "LastName")

# Contact-list attributes collapsed per person with a column-wise maximum.
CONTACT_ATTRIBUTES = (
    "VANID",
    "PreferredEmail",
    "PreferredPhone",
    "Address",
    "City",
    "State",
    "Zip",
    "Zip4",
    "CountryCode",
    "VoterVANID",
    "Support_CANDIDATE",
    "Volunteer_Ask",
    "Donor",
    "MonthlyDonor",
    "CountyName",
    "PrecinctName",
    "Notes",
)

CONTACTS = StructType(
    [StructField("VANID", LongType())]
    + _strings(
        [
            "FirstName",
            "LastName",
            "Address",
            "City",
            "State",
            "Zip",
            "Zip4",
            "CountryCode",
            "PreferredEmail",
            "PreferredPhone",
            "VoterVANID",
            "Support_CANDIDATE",
            "Volunteer_Ask",
            "Donor",
            "MonthlyDonor",
            "CountyName",
            "PrecinctName",
            "Notes",
        ]
    )
)

CAMPAIGN_KEY_PARTS = ("Donor_ZIP", "Donor_First_Name", "Donor_Last_Name")

CAMPAIGN_GIFTS = StructType(
    [
        StructField("Receipt_ID", StringType()),
        # Stored without a time zone: the calendar day is the day as stored.
        StructField("Receipt_Date", TimestampNTZType()),
        StructField("Donor_First_Name", StringType()),
        StructField("Donor_Last_Name", StringType()),
        StructField("Donor_ZIP", StringType()),
        StructField("Amount", MONEY),
    ]
)

# Table name -> (schema, columns that must exist in the files).
TABLES = {
    "districts": (DISTRICTS, ("geo_id", "state_fips_code", "district_fips_code", "district_geom")),
    "zip_areas": (ZIP_AREAS, ("zip_code", "zip_code_geom")),
    "committees": (COMMITTEES, ("cmte_id", "cmte_nm", "cycle")),
    "contributions": (CONTRIBUTIONS, CONTRIBUTION_REQUIRED + ("cycle",)),
    "voters": (VOTERS, VOTER_KEY_PARTS + VOTER_ATTRIBUTES + ("voterhistory",)),
    "contacts": (CONTACTS, CONTACT_KEY_PARTS + CONTACT_ATTRIBUTES),
    "campaign_gifts": (CAMPAIGN_GIFTS, CAMPAIGN_KEY_PARTS + ("Amount",)),
}

# Per-cycle profile metrics, in report order, with their types.
PROFILE_METRICS = (
    ("total", MONEY_SUM),
    ("largest", MONEY),
    ("number_of_donations", LongType()),
    ("list", StringType()),
    ("employment", StringType()),
)

PROFILE = StructType(
    [StructField("donor_key", StringType()), StructField("cycle", IntegerType())]
    + [StructField(n, t) for n, t in PROFILE_METRICS]
)


def side_by_side_schema(cycles=(2018, 2020)) -> StructType:
    """Schema of per-donor rows with one column per metric and cycle."""
    fields = [StructField("donor_key", StringType())]
    for name, dtype in PROFILE_METRICS:
        fields += [StructField(f"{name}_{c}", dtype) for c in cycles]
    return StructType(fields)


def report_schema(cycles=(2018, 2020)) -> StructType:
    """The 57-column donor report for two cycles."""
    fields = list(side_by_side_schema(cycles).fields)
    fields.append(StructField("voter_key", StringType()))
    fields += [StructField(c, StringType()) for c in VOTER_ATTRIBUTES]
    fields.append(StructField("voterhistory", StringType()))
    fields.append(StructField("contact_key", StringType()))
    fields += [StructField(c, CONTACTS[c].dataType) for c in CONTACT_ATTRIBUTES]
    fields.append(StructField("total_to_candidate", MONEY_SUM))
    return StructType(fields)
