"""Reference SQL (DuckDB dialect) that states what the district queries return.

These statements are written in the plain multi-step form of a report
script, not in the fused form the Spark jobs use, so comparing the two checks
the fusions (two-stage profiles, one-scan reattribution, cell-based spatial
join).  They run over views named like the input tables.

Dialect notes: ``||`` propagates NULL as the report requires (DuckDB's
``concat`` skips NULLs); a regular expression that does not match must give
NULL, hence the ``regexp_matches`` guards; DuckDB lower-cases 'İ' to 'i'
where the Unicode default mapping gives 'i' + U+0307, so that letter is
mapped before ``lower``.

The spatial reference compares every pair of edges whose bounding boxes,
widened by 0.01 degrees, overlap, and casts a ray from each part's first
vertex against every edge spanning its longitude.  The widening covers arc
bulge only for edges shorter than about a degree away from the poles and the
antimeridian, which holds for the boundary tables it is used with.
"""

from __future__ import annotations

import re

STATE = "36"
DISTRICT = "12"
CONDUIT = "C00401224"


def lower_key(expr: str) -> str:
    """SQL for the Unicode default lower-casing of ``expr``."""
    return f"lower(replace({expr}, 'İ', 'i' || chr(775)))"


def _edges(src: str) -> str:
    """CTEs ``{src}_t``: one row per edge of the regions in ``{src}(rid, g)``."""
    return f"""
{src}_p AS (SELECT rid, pi, g[pi] AS rings FROM (SELECT rid, g, generate_subscripts(g, 1) AS pi FROM {src})),
{src}_r AS (
  SELECT rid, pi, ri,
         list_filter(rings[ri], lambda v: v IS NOT NULL AND v.lon IS NOT NULL AND v.lat IS NOT NULL) AS verts
  FROM (SELECT rid, pi, rings, generate_subscripts(rings, 1) AS ri FROM {src}_p)),
{src}_v AS (
  SELECT rid, pi, ri, vi, verts[vi] AS a, verts[CASE WHEN vi = len(verts) THEN 1 ELSE vi + 1 END] AS b
  FROM (SELECT rid, pi, ri, verts, generate_subscripts(verts, 1) AS vi FROM {src}_r)),
{src}_u AS (
  SELECT rid, pi, ri, vi, a.lon AS a_lon, a.lat AS a_lat, b.lon AS b_lon, b.lat AS b_lat,
         cos(radians(a.lat)) * cos(radians(a.lon)) AS a1, cos(radians(a.lat)) * sin(radians(a.lon)) AS a2,
         sin(radians(a.lat)) AS a3,
         cos(radians(b.lat)) * cos(radians(b.lon)) AS b1, cos(radians(b.lat)) * sin(radians(b.lon)) AS b2,
         sin(radians(b.lat)) AS b3
  FROM {src}_v),
{src}_c AS (SELECT *, a2 * b3 - a3 * b2 AS r1, a3 * b1 - a1 * b3 AS r2, a1 * b2 - a2 * b1 AS r3 FROM {src}_u),
{src}_n AS (
  SELECT *, r1 / nl AS n1, r2 / nl AS n2, r3 / nl AS n3
  FROM (SELECT *, sqrt(r1 * r1 + r2 * r2 + r3 * r3) AS nl FROM {src}_c) WHERE nl > 0),
{src}_t AS (
  SELECT *,
         n2 * a3 - n3 * a2 AS ta1, n3 * a1 - n1 * a3 AS ta2, n1 * a2 - n2 * a1 AS ta3,
         n2 * b3 - n3 * b2 AS tb1, n3 * b1 - n1 * b3 AS tb2, n1 * b2 - n2 * b1 AS tb3,
         least(a_lon, b_lon) - 0.01 AS lon_lo, greatest(a_lon, b_lon) + 0.01 AS lon_hi,
         least(a_lat, b_lat) - 0.01 AS lat_lo, greatest(a_lat, b_lat) + 0.01 AS lat_hi
  FROM {src}_n),
{src}_anchor AS (
  SELECT rid, pi, a_lon AS p_lon, a1 AS p1, a2 AS p2, a3 AS p3 FROM {src}_t WHERE ri = 1
  QUALIFY row_number() OVER (PARTITION BY rid, pi ORDER BY vi) = 1)"""


def _dot(x: str, y: str) -> str:
    return f"({x}1 * {y}1 + {x}2 * {y}2 + {x}3 * {y}3)"


def _on(n: str, ta: str, tb: str, a: str, b: str, p: str, tol: str = "1e-10") -> str:
    d2a = " + ".join(f"({p}{i} - {a}{i}) * ({p}{i} - {a}{i})" for i in (1, 2, 3))
    d2b = " + ".join(f"({p}{i} - {b}{i}) * ({p}{i} - {b}{i})" for i in (1, 2, 3))
    return (
        f"((abs({_dot(n, p)}) <= {tol} AND {_dot(ta, p)} >= -{tol} AND {_dot(tb, p)} <= {tol})"
        f" OR ({d2a}) <= 1e-20 OR ({d2b}) <= 1e-20)"
    )


def _wrap(x: str) -> str:
    return f"(((({x}) + 180.0) % 360.0 + 360.0) % 360.0 - 180.0)"


def _ray(p: str, e: str) -> str:
    da = _wrap(f"{e}.a_lon - {p}.p_lon")
    db = _wrap(f"{e}.b_lon - {p}.p_lon")
    side = f"({e}.n1 * {p}.p1 + {e}.n2 * {p}.p2 + {e}.n3 * {p}.p3)"
    return f"(({da} > 0) != ({db} > 0)) AND abs({da} - {db}) < 180.0 AND {side} * ({db} - {da}) < 0"


def spatial_pairs_sql(left_src: str, right_src: str) -> str:
    """A query of distinct (lid, rid) pairs of intersecting regions of two sources."""
    cross = " AND ".join(
        f"({s}) > 0"
        for s in (
            "-" + _dot("L.n", "R.a"),
            _dot("L.n", "R.b"),
            "-" + _dot("R.n", "L.b"),
            _dot("R.n", "L.a"),
        )
    )
    cross_neg = cross.replace(") > 0", ") < 0")
    meet = " OR ".join(
        [
            f"({cross})",
            f"({cross_neg})",
            _on("L.n", "L.ta", "L.tb", "L.a", "L.b", "R.a"),
            _on("L.n", "L.ta", "L.tb", "L.a", "L.b", "R.b"),
            _on("R.n", "R.ta", "R.tb", "R.a", "R.b", "L.a"),
            _on("R.n", "R.ta", "R.tb", "R.a", "R.b", "L.b"),
        ]
    )
    return f"""
boundary AS (
  SELECT DISTINCT L.rid AS lid, R.rid AS rid FROM {left_src}_t L JOIN {right_src}_t R
    ON L.lon_lo <= R.lon_hi AND R.lon_lo <= L.lon_hi AND L.lat_lo <= R.lat_hi AND R.lat_lo <= L.lat_hi
  WHERE {meet}),
left_in AS (
  SELECT P.rid AS lid, E.rid AS rid FROM {left_src}_anchor P JOIN {right_src}_t E
    ON E.lon_lo <= P.p_lon AND P.p_lon <= E.lon_hi
  WHERE {_ray("P", "E")}
  GROUP BY P.rid, P.pi, E.rid HAVING count(*) % 2 = 1),
right_in AS (
  SELECT E.rid AS lid, P.rid AS rid FROM {right_src}_anchor P JOIN {left_src}_t E
    ON E.lon_lo <= P.p_lon AND P.p_lon <= E.lon_hi
  WHERE {_ray("P", "E")}
  GROUP BY P.rid, P.pi, E.rid HAVING count(*) % 2 = 1),
pairs AS (SELECT lid, rid FROM boundary UNION SELECT lid, rid FROM left_in UNION SELECT lid, rid FROM right_in)"""


def _spatial_ctes(district_filter: str) -> str:
    return (
        f"dsrc AS (SELECT geo_id AS rid, district_geom AS g FROM districts {district_filter}),\n"
        "zsrc AS (SELECT zip_code AS rid, zip_code_geom AS g FROM zip_areas),"
        + _edges("dsrc")
        + ","
        + _edges("zsrc")
        + ","
        + spatial_pairs_sql("dsrc", "zsrc")
    )


SPATIAL_INTERSECTIONS_SQL = (
    "WITH " + _spatial_ctes("") + "\nSELECT lid AS geo_id, rid AS zip_code FROM pairs"
)

DISTRICT_ZIP_LIST_SQL = (
    "WITH "
    + _spatial_ctes(f"WHERE state_fips_code = '{STATE}' AND district_fips_code = '{DISTRICT}'")
    + "\nSELECT DISTINCT rid AS zip_code FROM pairs"
)

DISTRICT_ZIP_COUNTS_SQL = (
    "WITH "
    + _spatial_ctes("")
    + """
SELECT d.geo_id, d.state_fips_code, d.district_fips_code, CAST(count(DISTINCT p.rid) AS BIGINT) AS n_zips
FROM districts d LEFT JOIN pairs p ON p.lid = d.geo_id
GROUP BY d.geo_id, d.state_fips_code, d.district_fips_code"""
)

SPLIT_ZIPS_SQL = (
    "WITH "
    + _spatial_ctes("")
    + """
SELECT rid AS zip_code, CAST(count(DISTINCT lid) AS BIGINT) AS n_districts,
       list_sort(list(DISTINCT lid)) AS geo_ids
FROM pairs GROUP BY rid HAVING count(DISTINCT lid) >= 2"""
)

CONDUIT_REATTRIBUTION_SQL = f"""
SELECT cycle, sub_id,
       CASE WHEN regexp_matches(memo_text, 'C[0-9]+') THEN regexp_extract(memo_text, 'C[0-9]+') END AS cmte_id
FROM contributions WHERE cmte_id = '{CONDUIT}'
UNION ALL
SELECT cycle, sub_id, cmte_id FROM contributions WHERE cmte_id <> '{CONDUIT}'"""

_REATTRIBUTED = f"""
  SELECT cycle, sub_id,
         CASE WHEN regexp_matches(memo_text, 'C[0-9]+') THEN regexp_extract(memo_text, 'C[0-9]+') END AS cmte_id,
         name, zip_code, transaction_amt, employer, occupation, transaction_dt
  FROM contributions WHERE cmte_id = '{CONDUIT}'
  UNION ALL
  SELECT cycle, sub_id, cmte_id, name, zip_code, transaction_amt, employer, occupation, transaction_dt
  FROM contributions WHERE cmte_id <> '{CONDUIT}'"""

_STEPS = f"""
zips AS ({{{{district_zip_list}}}}),
reattributed AS ({_REATTRIBUTED}),
restricted AS (
  SELECT cycle, sub_id, cmte_id, CAST(NULL AS VARCHAR) AS cmte_nm, name, substr(zip_code, 1, 5) AS zip5,
         transaction_amt, employer, occupation, transaction_dt
  FROM reattributed WHERE substr(zip_code, 1, 5) IN (SELECT zip_code FROM zips)),
named AS (
  SELECT r.cycle, r.sub_id, r.cmte_id, c.cmte_nm, r.name, r.zip5, r.transaction_amt, r.employer, r.occupation,
         r.transaction_dt
  FROM restricted r JOIN committees c ON c.cycle = r.cycle AND c.cmte_id = r.cmte_id),
keyed AS (
  SELECT *, {lower_key("zip5 || '+' || (CASE WHEN regexp_matches(name, ', ([^ ]*)') THEN regexp_extract(name, ', ([^ ]*)', 1) END) || '+' || regexp_extract(name, '^[^ ,]*', 0)")} AS donor_key
  FROM named),
ranked AS (
  SELECT donor_key, cycle, transaction_amt, cmte_nm,
         row_number() OVER (PARTITION BY donor_key, cycle
                            ORDER BY transaction_amt DESC NULLS LAST, cmte_nm ASC NULLS LAST) AS gift_rank
  FROM keyed WHERE donor_key IS NOT NULL),
top5 AS (
  SELECT donor_key, cycle,
         string_agg('$' || regexp_replace(CAST(transaction_amt AS VARCHAR), '\\.?0+$', '') || ' ' || cmte_nm, ','
                    ORDER BY gift_rank) AS list
  FROM ranked WHERE gift_rank <= 5 GROUP BY donor_key, cycle),
emp AS (
  SELECT donor_key, cycle,
         string_agg(DISTINCT ' ' || occupation || '/' || employer, ',' ORDER BY ' ' || occupation || '/' || employer)
           AS employment_distinct,
         string_agg(' ' || occupation || '/' || employer, ',' ORDER BY ' ' || occupation || '/' || employer)
           AS employment_repeated
  FROM keyed WHERE donor_key IS NOT NULL GROUP BY donor_key, cycle),
profiles AS (
  SELECT k.donor_key, k.cycle, CAST(sum(k.transaction_amt) AS DECIMAL(28,2)) AS total,
         CAST(max(k.transaction_amt) AS DECIMAL(18,2)) AS largest,
         CAST(count(k.transaction_amt) AS BIGINT) AS number_of_donations
  FROM keyed k WHERE k.donor_key IS NOT NULL GROUP BY k.donor_key, k.cycle),
full_profiles AS (
  SELECT p.donor_key, p.cycle, p.total, p.largest, p.number_of_donations, t.list,
         CASE WHEN p.cycle = 2020 THEN e.employment_distinct ELSE e.employment_repeated END AS employment
  FROM profiles p JOIN top5 t USING (donor_key, cycle) JOIN emp e USING (donor_key, cycle)),
p20 AS (SELECT * FROM full_profiles WHERE cycle = 2020),
p18 AS (SELECT * FROM full_profiles WHERE cycle = 2018)"""

_SIDE = """
  SELECT coalesce(p20.donor_key, p18.donor_key) AS donor_key,
         p18.total AS total_2018, p20.total AS total_2020, p18.largest AS largest_2018, p20.largest AS largest_2020,
         p18.number_of_donations AS number_of_donations_2018, p20.number_of_donations AS number_of_donations_2020,
         p18.list AS list_2018, p20.list AS list_2020, p18.employment AS employment_2018,
         p20.employment AS employment_2020
  FROM p20 {join} p18 ON p18.donor_key = p20.donor_key"""

_VOTER_ATTRS = (
    "enrollment otherparty countycode ed ld towncity ward cd sd ad lastvoteddate prevyearvoted prevcounty "
    "prevaddress prevname countyvrnumber regdate vrsource idrequired idmet status reasoncode inact_date "
    "purge_date sboeid"
).split()
_CONTACT_ATTRS = (
    "VANID PreferredEmail PreferredPhone Address City State Zip Zip4 CountryCode VoterVANID Support_CANDIDATE "
    "Volunteer_Ask Donor MonthlyDonor CountyName PrecinctName Notes"
).split()

CONSOLIDATED_VOTERS_SQL = f"""
SELECT {lower_key("rzip5 || '+' || firstname || '+' || lastname")} AS voter_key,
       {", ".join(f"max({c}) AS {c}" for c in _VOTER_ATTRS)},
       string_agg(DISTINCT voterhistory, ',' ORDER BY voterhistory) AS voterhistory
FROM voters GROUP BY 1"""

CONSOLIDATED_CONTACTS_SQL = f"""
SELECT {lower_key("Zip || '+' || FirstName || '+' || LastName")} AS contact_key,
       {", ".join(f"max({c}) AS {c}" for c in _CONTACT_ATTRS)}
FROM contacts GROUP BY 1"""

CAMPAIGN_TOTALS_SQL = f"""
SELECT {lower_key("Donor_ZIP || '+' || Donor_First_Name || '+' || Donor_Last_Name")} AS campaign_key,
       CAST(sum(Amount) AS DECIMAL(28,2)) AS total_to_candidate
FROM campaign_gifts GROUP BY 1"""

LOOKUP_KEYS_SQL = f"""
SELECT 'voters' AS source, sboeid AS row_id, {lower_key("rzip5 || '+' || firstname || '+' || lastname")} AS person_key
FROM voters
UNION ALL
SELECT 'contacts', CAST(VANID AS VARCHAR), {lower_key("Zip || '+' || FirstName || '+' || LastName")} FROM contacts
UNION ALL
SELECT 'campaign_gifts', Receipt_ID,
       {lower_key("Donor_ZIP || '+' || Donor_First_Name || '+' || Donor_Last_Name")} FROM campaign_gifts"""


def _with(select: str, ctes: str = "") -> str:
    """The report steps, optional further CTEs, then ``select``."""
    return "WITH " + _STEPS + (",\n" + ctes if ctes else "") + "\n" + select


def _report(join: str) -> str:
    return _with(
        f"""SELECT side.*, v.voter_key, {", ".join("v." + a for a in _VOTER_ATTRS)}, v.voterhistory,
       c.contact_key, {", ".join("c." + a for a in _CONTACT_ATTRS)}, g.total_to_candidate
FROM side LEFT JOIN g ON g.campaign_key = side.donor_key
LEFT JOIN v ON v.voter_key = side.donor_key
LEFT JOIN c ON c.contact_key = side.donor_key""",
        f"""side AS ({_SIDE.format(join=join)}),
v AS ({CONSOLIDATED_VOTERS_SQL}),
c AS ({CONSOLIDATED_CONTACTS_SQL}),
g AS ({CAMPAIGN_TOTALS_SQL})""",
    )


QUERIES = {
    "spatial_intersections": SPATIAL_INTERSECTIONS_SQL,
    "district_zip_list": DISTRICT_ZIP_LIST_SQL,
    "district_zip_counts": DISTRICT_ZIP_COUNTS_SQL,
    "split_zips": SPLIT_ZIPS_SQL,
    "conduit_reattribution": CONDUIT_REATTRIBUTION_SQL,
    "zip_restricted_gifts": _with(
        "SELECT cycle, sub_id, cmte_id, cmte_nm, name, zip5, transaction_amt, employer, occupation"
        " FROM restricted"
    ),
    "named_gifts": _with(
        "SELECT cycle, sub_id, cmte_id, cmte_nm, name, zip5, transaction_amt, employer, occupation"
        " FROM named"
    ),
    "donor_keys": _with("SELECT sub_id, cycle, name, donor_key FROM keyed"),
    "top_gifts": _with(
        "SELECT donor_key, cycle, CAST(gift_rank AS BIGINT) AS gift_rank, transaction_amt, cmte_nm"
        " FROM ranked WHERE gift_rank <= 5"
    ),
    "top_gift_lists": _with(
        "SELECT p.donor_key, p.cycle, t.list FROM profiles p LEFT JOIN top5 t USING (donor_key, cycle)"
    ),
    "employment_distinct": _with(
        "SELECT donor_key, cycle, employment_distinct AS employment FROM emp"
    ),
    "employment_repeated": _with(
        "SELECT donor_key, cycle, employment_repeated AS employment FROM emp"
    ),
    "donor_cycle_profiles": _with("SELECT * FROM full_profiles"),
    "cycles_side_by_side": _with(_SIDE.format(join="LEFT JOIN")),
    "cycles_side_by_side_either": _with(_SIDE.format(join="FULL JOIN")),
    "consolidated_voters": CONSOLIDATED_VOTERS_SQL,
    "consolidated_contacts": CONSOLIDATED_CONTACTS_SQL,
    "campaign_totals": CAMPAIGN_TOTALS_SQL,
    "lookup_keys": LOOKUP_KEYS_SQL,
    "donor_report": _report("LEFT JOIN"),
    "donor_report_either_cycle": _report("FULL JOIN"),
    "donor_report_lookups": _report("LEFT JOIN"),
    "donor_report_csv_export": _report("LEFT JOIN"),
}


_NATIONAL_KEY = lower_key(
    "substr(zip_code, 1, 5) || '+' || (CASE WHEN regexp_matches(name, ', ([^ ]*)') "
    "THEN regexp_extract(name, ', ([^ ]*)', 1) END) || '+' || regexp_extract(name, '^[^ ,]*', 0)"
)

_LIGHT_SIDE = """
  SELECT coalesce(a.donor_key, b.donor_key) AS donor_key,
         b.total AS total_2018, a.total AS total_2020, b.largest AS largest_2018, a.largest AS largest_2020,
         b.number_of_donations AS number_of_donations_2018, a.number_of_donations AS number_of_donations_2020
  FROM (SELECT * FROM profiles WHERE cycle = 2020) a FULL JOIN (SELECT * FROM profiles WHERE cycle = 2018) b
    ON a.donor_key = b.donor_key"""

QUERIES.update(
    {
        "district_zip_array": "WITH z AS ({{district_zip_list}})\n"
        "SELECT coalesce(list_sort(list(zip_code)), []::VARCHAR[]) AS zip_codes, CAST(count(*) AS BIGINT) AS n_zips FROM z",
        "repeated_contribution_rows": "SELECT sub_id, CAST(count(*) AS BIGINT) AS n_copies FROM contributions "
        "GROUP BY sub_id HAVING count(*) >= 2",
        "amended_refilings": """
SELECT cycle, cmte_id, tran_id, CAST(count(DISTINCT sub_id) AS BIGINT) AS n_versions,
       CAST(count(DISTINCT CASE WHEN amndt_ind = 'A' THEN sub_id END) AS BIGINT) AS n_amended,
       coalesce(min(transaction_amt) <> max(transaction_amt), false) AS amounts_differ
FROM contributions WHERE cycle IS NOT NULL AND cmte_id IS NOT NULL AND tran_id IS NOT NULL
GROUP BY cycle, cmte_id, tran_id HAVING count(DISTINCT sub_id) >= 2""",
        "out_of_cycle_gifts": """
SELECT DISTINCT sub_id, cycle, transaction_dt,
       CASE WHEN transaction_dt IS NULL THEN 'missing'
            WHEN transaction_dt < make_date(cycle - 1, 1, 1) THEN 'early' ELSE 'late' END AS issue
FROM contributions
WHERE transaction_dt IS NULL OR transaction_dt < make_date(cycle - 1, 1, 1)
   OR transaction_dt > make_date(cycle, 12, 31)""",
        "unknown_recipient_gifts": f"""
WITH r AS ({_REATTRIBUTED})
SELECT cycle, cmte_id, CAST(count(*) AS BIGINT) AS n_gifts, CAST(sum(transaction_amt) AS DECIMAL(28,2)) AS total
FROM r WHERE cmte_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM committees c WHERE c.cycle = r.cycle AND c.cmte_id = r.cmte_id)
GROUP BY cycle, cmte_id""",
        "committee_id_conflicts": """
SELECT cycle, cmte_id, CAST(count(*) AS BIGINT) AS n_rows,
       coalesce(list_sort(list(DISTINCT cmte_nm) FILTER (WHERE cmte_nm IS NOT NULL)), []::VARCHAR[]) AS names
FROM committees GROUP BY cycle, cmte_id HAVING count(*) >= 2""",
        "voter_key_duplicates": f"""
SELECT {lower_key("rzip5 || '+' || firstname || '+' || lastname")} AS voter_key,
       CAST(count(DISTINCT sboeid) AS BIGINT) AS n_registrations, CAST(count(*) AS BIGINT) AS n_rows
FROM voters WHERE rzip5 IS NOT NULL AND firstname IS NOT NULL AND lastname IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT sboeid) >= 2""",
        "contact_duplicates": f"""
SELECT {lower_key("Zip || '+' || FirstName || '+' || LastName")} AS contact_key,
       CAST(count(*) AS BIGINT) AS n_records, list_sort(list(VANID)) AS vanids
FROM contacts WHERE Zip IS NOT NULL AND FirstName IS NOT NULL AND LastName IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2""",
        "unresolved_conduit_gifts": f"""
WITH x AS (
  SELECT sub_id, cycle, memo_text,
         CASE WHEN regexp_matches(memo_text, 'C[0-9]+') THEN regexp_extract(memo_text, 'C[0-9]+') END AS extracted_id
  FROM contributions WHERE cmte_id = '{CONDUIT}')
SELECT sub_id, cycle, memo_text, extracted_id,
       CASE WHEN extracted_id IS NULL THEN 'no_id' ELSE 'unknown_committee' END AS reason
FROM x WHERE extracted_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM committees c WHERE c.cycle = x.cycle AND c.cmte_id = x.extracted_id)""",
        "key_name_variants": _with(
            "SELECT donor_key, CAST(count(DISTINCT name) AS BIGINT) AS n_names, list_sort(list(DISTINCT name)) AS names"
            " FROM keyed WHERE donor_key IS NOT NULL GROUP BY donor_key HAVING count(DISTINCT name) >= 2"
        ),
        "unkeyed_district_gifts": _with(
            "SELECT sub_id, cycle, name, transaction_amt FROM keyed WHERE donor_key IS NULL"
        ),
        "committee_district_totals": _with(
            f"""SELECT cycle, cmte_id, CAST(count(*) AS BIGINT) AS n_gifts, CAST(count(DISTINCT k) AS BIGINT) AS n_donors,
       CAST(sum(transaction_amt) AS DECIMAL(28,2)) AS total
FROM (SELECT *, {lower_key("zip5 || '+' || (CASE WHEN regexp_matches(name, ', ([^ ]*)') THEN regexp_extract(name, ', ([^ ]*)', 1) END) || '+' || regexp_extract(name, '^[^ ,]*', 0)")} AS k
      FROM restricted r WHERE EXISTS (SELECT 1 FROM committees c WHERE c.cycle = r.cycle AND c.cmte_id = r.cmte_id))
GROUP BY cycle, cmte_id"""
        ),
        "conduit_recipient_totals": f"""
WITH r AS (
  SELECT cycle, CASE WHEN regexp_matches(memo_text, 'C[0-9]+') THEN regexp_extract(memo_text, 'C[0-9]+') END AS cmte_id,
         true AS via, transaction_amt FROM contributions WHERE cmte_id = '{CONDUIT}'
  UNION ALL
  SELECT cycle, cmte_id, false, transaction_amt FROM contributions WHERE cmte_id <> '{CONDUIT}')
SELECT cycle, cmte_id,
       CAST(count(*) FILTER (WHERE via) AS BIGINT) AS conduit_gifts,
       CAST(sum(transaction_amt) FILTER (WHERE via) AS DECIMAL(28,2)) AS conduit_total,
       CAST(count(*) FILTER (WHERE NOT via) AS BIGINT) AS direct_gifts,
       CAST(sum(transaction_amt) FILTER (WHERE NOT via) AS DECIMAL(28,2)) AS direct_total
FROM r WHERE cmte_id IS NOT NULL GROUP BY cycle, cmte_id""",
        "zip_cycle_totals": _with(
            "SELECT zip5, cycle, CAST(count(*) AS BIGINT) AS n_gifts, CAST(count(DISTINCT donor_key) AS BIGINT) AS n_donors,"
            " CAST(sum(transaction_amt) AS DECIMAL(28,2)) AS total FROM keyed GROUP BY zip5, cycle"
        ),
        "employer_totals": _with(
            "SELECT cycle, employer, CAST(count(*) AS BIGINT) AS n_gifts, CAST(count(DISTINCT donor_key) AS BIGINT) AS n_donors,"
            " CAST(sum(transaction_amt) AS DECIMAL(28,2)) AS total FROM keyed GROUP BY cycle, employer"
        ),
        "occupation_totals": _with(
            "SELECT cycle, occupation, CAST(count(*) AS BIGINT) AS n_gifts, CAST(count(DISTINCT donor_key) AS BIGINT) AS n_donors,"
            " CAST(sum(transaction_amt) AS DECIMAL(28,2)) AS total FROM keyed GROUP BY cycle, occupation"
        ),
        "donor_committee_totals": _with(
            "SELECT donor_key, cycle, cmte_id, CAST(count(*) AS BIGINT) AS n_gifts,"
            " CAST(sum(transaction_amt) AS DECIMAL(28,2)) AS total, CAST(max(transaction_amt) AS DECIMAL(18,2)) AS largest"
            " FROM keyed WHERE donor_key IS NOT NULL GROUP BY donor_key, cycle, cmte_id"
        ),
        "co_giving_committee_pairs": _with(
            "SELECT a.cycle, a.cmte_id AS cmte_a, b.cmte_id AS cmte_b, CAST(count(DISTINCT a.donor_key) AS BIGINT) AS n_shared_donors"
            " FROM dc a JOIN dc b ON a.cycle = b.cycle AND a.donor_key = b.donor_key AND a.cmte_id < b.cmte_id"
            " GROUP BY a.cycle, a.cmte_id, b.cmte_id",
            "dc AS (SELECT DISTINCT cycle, donor_key, cmte_id FROM keyed WHERE donor_key IS NOT NULL)",
        ),
        "committee_top_donors": _with(
            "SELECT cycle, cmte_id, CAST(donor_rank AS BIGINT) AS donor_rank, donor_key, total FROM ("
            " SELECT *, row_number() OVER (PARTITION BY cycle, cmte_id ORDER BY total DESC NULLS LAST, donor_key) AS donor_rank"
            " FROM dct) WHERE donor_rank <= 10",
            "dct AS (SELECT donor_key, cycle, cmte_id, CAST(sum(transaction_amt) AS DECIMAL(28,2)) AS total"
            " FROM keyed WHERE donor_key IS NOT NULL GROUP BY donor_key, cycle, cmte_id)",
        ),
        "new_donors": _with(
            "SELECT donor_key, total_2020, number_of_donations_2020 FROM side"
            " WHERE number_of_donations_2020 IS NOT NULL AND number_of_donations_2018 IS NULL",
            "side AS (" + _LIGHT_SIDE + ")",
        ),
        "lapsed_donors": _with(
            "SELECT donor_key, total_2018, largest_2018 FROM side"
            " WHERE number_of_donations_2018 IS NOT NULL AND number_of_donations_2020 IS NULL",
            "side AS (" + _LIGHT_SIDE + ")",
        ),
        "donor_growth": _with(
            "SELECT donor_key, total_2018, total_2020, CAST(total_2020 - total_2018 AS DECIMAL(29,2)) AS change FROM side"
            " WHERE number_of_donations_2018 IS NOT NULL AND number_of_donations_2020 IS NOT NULL",
            "side AS (" + _LIGHT_SIDE + ")",
        ),
        "largest_district_donors": _with(
            "SELECT CAST(donor_rank AS BIGINT) AS donor_rank, donor_key, total, number_of_donations FROM ("
            " SELECT *, row_number() OVER (ORDER BY total DESC NULLS LAST, donor_key) AS donor_rank"
            " FROM profiles WHERE cycle = 2020) WHERE donor_rank <= 100"
        ),
        "monthly_gift_totals": _with(
            "SELECT cycle, CAST(date_trunc('month', transaction_dt) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n_gifts,"
            " CAST(sum(transaction_amt) AS DECIMAL(28,2)) AS total FROM named GROUP BY 1, 2"
        ),
        "refund_summary": _with(
            "SELECT donor_key, cycle, CAST(count(*) AS BIGINT) AS n_refunds,"
            " CAST(sum(transaction_amt) AS DECIMAL(28,2)) AS refund_total FROM keyed"
            " WHERE donor_key IS NOT NULL AND transaction_amt < 0 GROUP BY donor_key, cycle"
        ),
        "campaign_donors_outside_report": _with(
            "SELECT campaign_key, total_to_candidate FROM g WHERE campaign_key IS NOT NULL"
            " AND campaign_key NOT IN (SELECT donor_key FROM profiles WHERE cycle = 2020)",
            "g AS (" + CAMPAIGN_TOTALS_SQL + ")",
        ),
        "match_rate_summary": "WITH r AS ({{donor_report}})\n"
        "SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(voter_key) AS BIGINT) AS n_voter,"
        " CAST(count(contact_key) AS BIGINT) AS n_contact, CAST(count(total_to_candidate) AS BIGINT) AS n_campaign,"
        " CAST(count(*) FILTER (WHERE voter_key IS NOT NULL AND contact_key IS NOT NULL"
        " AND total_to_candidate IS NOT NULL) AS BIGINT) AS n_all FROM r",
        "enrollment_breakdown": "WITH r AS ({{donor_report}})\n"
        "SELECT enrollment, CAST(count(*) AS BIGINT) AS n_donors, CAST(sum(total_2020) AS DECIMAL(38,2)) AS total_2020"
        " FROM r GROUP BY enrollment",
        "prospects_without_campaign_gift": "WITH r AS ({{donor_report}})\n"
        "SELECT donor_key, total_2020, enrollment, contact_key, PreferredEmail FROM r WHERE total_to_candidate IS NULL",
    }
)


# Streaming and incremental jobs end in the same tables as their batch forms.
QUERIES.update(
    {
        "streaming_kept_gifts": _with(
            "SELECT cycle, sub_id, cmte_id, cmte_nm, name, zip5, transaction_amt, employer, occupation, donor_key"
            " FROM keyed"
        ),
        "streaming_donor_profiles": QUERIES["donor_cycle_profiles"],
        "donor_profiles_upsert": QUERIES["donor_cycle_profiles"],
        "donor_report_refresh": QUERIES["donor_report"],
        "streaming_campaign_totals": CAMPAIGN_TOTALS_SQL,
        "streaming_daily_campaign_receipts": "SELECT CAST(Receipt_Date AS DATE) AS receipt_day,"
        " CAST(count(*) AS BIGINT) AS n_receipts, CAST(sum(Amount) AS DECIMAL(28,2)) AS total"
        " FROM campaign_gifts GROUP BY 1",
        "contributions_load": "SELECT cmte_id, amndt_ind, rpt_tp, transaction_pgi, image_num, transaction_tp, entity_tp,"
        " name, city, state, zip_code, employer, occupation, transaction_dt, transaction_amt, other_id, tran_id,"
        " file_num, memo_cd, memo_text, sub_id, cycle FROM contributions",
    }
)


QUERIES["committee_cycle_trends"] = _with(
    f"""SELECT cmte_id, cycle, month, n_gifts, n_donors, total,
       CASE WHEN month IS NOT NULL THEN CAST(sum(total) OVER (
         PARTITION BY cmte_id, cycle ORDER BY month ASC NULLS LAST
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) END AS cumulative_total
FROM (SELECT cmte_id, cycle, CAST(date_trunc('month', transaction_dt) AS DATE) AS month,
             CAST(count(*) AS BIGINT) AS n_gifts, CAST(count(DISTINCT donor_key) AS BIGINT) AS n_donors,
             CAST(sum(transaction_amt) AS DECIMAL(28,2)) AS total
      FROM (SELECT *, {lower_key("zip5 || '+' || (CASE WHEN regexp_matches(name, ', ([^ ]*)') THEN regexp_extract(name, ', ([^ ]*)', 1) END) || '+' || regexp_extract(name, '^[^ ,]*', 0)")} AS donor_key
            FROM restricted r WHERE EXISTS (SELECT 1 FROM committees c WHERE c.cycle = r.cycle AND c.cmte_id = r.cmte_id)) k
      GROUP BY 1, 2, 3) m"""
)

QUERIES["earmark_double_filings"] = f"""
WITH r AS (
  SELECT cycle,
         CASE WHEN cmte_id = '{CONDUIT}' THEN
              CASE WHEN regexp_matches(memo_text, 'C[0-9]+') THEN regexp_extract(memo_text, 'C[0-9]+') END
              ELSE cmte_id END AS cmte_id,
         lower(name) AS donor_name, substr(zip_code, 1, 5) AS zip5, transaction_dt, transaction_amt,
         CASE WHEN cmte_id = '{CONDUIT}' THEN 'conduit' WHEN transaction_tp = '15E' THEN 'recipient' END AS side
  FROM contributions)
SELECT cycle, cmte_id, donor_name, zip5, transaction_dt, transaction_amt,
       CAST(count(*) FILTER (WHERE side = 'conduit') AS BIGINT) AS n_conduit_rows,
       CAST(count(*) FILTER (WHERE side = 'recipient') AS BIGINT) AS n_recipient_rows
FROM r
WHERE side IS NOT NULL AND cmte_id IS NOT NULL AND donor_name IS NOT NULL AND zip5 IS NOT NULL
  AND transaction_dt IS NOT NULL AND transaction_amt IS NOT NULL
GROUP BY cycle, cmte_id, donor_name, zip5, transaction_dt, transaction_amt
HAVING count(*) FILTER (WHERE side = 'conduit') > 0 AND count(*) FILTER (WHERE side = 'recipient') > 0"""


_KEY_EXPR = lower_key(
    "zip5 || '+' || (CASE WHEN regexp_matches(name, ', ([^ ]*)') THEN regexp_extract(name, ', ([^ ]*)', 1) END)"
    " || '+' || regexp_extract(name, '^[^ ,]*', 0)"
)

QUERIES["district_donor_counts"] = (
    "WITH "
    + _spatial_ctes(f"WHERE state_fips_code = '{STATE}'")
    + f""",
mapping AS (SELECT DISTINCT d.district_fips_code, p.rid AS zip_code FROM pairs p JOIN districts d ON d.geo_id = p.lid),
reattributed AS ({_REATTRIBUTED}),
named AS (
  SELECT r.cycle, r.name, substr(r.zip_code, 1, 5) AS zip5, r.transaction_amt
  FROM reattributed r JOIN committees c ON c.cycle = r.cycle AND c.cmte_id = r.cmte_id
  WHERE substr(r.zip_code, 1, 5) IN (SELECT zip_code FROM mapping)),
keyed AS (SELECT *, {_KEY_EXPR} AS donor_key FROM named)
SELECT m.district_fips_code, k.cycle, CAST(count(DISTINCT k.donor_key) AS BIGINT) AS n_donors,
       CAST(sum(k.transaction_amt) AS DECIMAL(28,2)) AS total
FROM keyed k JOIN mapping m ON m.zip_code = k.zip5
WHERE k.donor_key IS NOT NULL
GROUP BY m.district_fips_code, k.cycle"""
)


def _boundary_problem(geom: str) -> str:
    return f"""CASE WHEN {geom} IS NULL THEN 'null'
         WHEN len({geom}) = 0 OR list_bool_and(list_transform({geom}, lambda p: len(flatten(p)) = 0)) THEN 'empty'
         WHEN list_bool_or(list_transform({geom}, lambda p: coalesce(list_bool_or(list_transform(p,
              lambda r: len(list_distinct(list_filter(r, lambda v: v IS NOT NULL))) < 3)), false))) THEN 'short_ring'
         END"""


QUERIES["boundary_checks"] = f"""
SELECT * FROM (
  SELECT 'districts' AS source, geo_id AS id, {_boundary_problem("district_geom")} AS problem FROM districts
  UNION ALL
  SELECT 'zip_areas', zip_code, {_boundary_problem("zip_code_geom")} FROM zip_areas)
WHERE problem IS NOT NULL"""


def reference_sql(name: str) -> str:
    """The reference statement for query ``name``, with its parts filled in."""
    text = QUERIES[name]

    def fill(m: re.Match) -> str:
        return reference_sql(m.group(1))

    return re.sub(r"\{\{(\w+)\}\}", fill, text)
