"""Reference SQL (DuckDB dialect) for the jobs over settled gifts.

It states the rules row by row: an amendment looks for older rows, and receipts are
numbered next to the conduit's rows. ``{{name}}`` stands for another reference statement.
"""

from __future__ import annotations

from donorlens.plans.reference_sql import CAMPAIGN_TOTALS_SQL, CONDUIT, lower_key, reference_sql

_FIRST_NAME = "CASE WHEN regexp_matches(name, ', ([^ ]*)') THEN regexp_extract(name, ', ([^ ]*)', 1) END"
_DONOR_KEY = lower_key(f"substr(zip_code, 1, 5) || '+' || ({_FIRST_NAME}) || '+' || regexp_extract(name, '^[^ ,]*', 0)")

SETTLED_CONTRIBUTIONS_SQL = f"""
WITH once AS (
  SELECT DISTINCT ON (sub_id) *,
         CASE WHEN cmte_id <> '{CONDUIT}' THEN cmte_id
              WHEN cmte_id = '{CONDUIT}' AND regexp_matches(memo_text, 'C[0-9]+') THEN regexp_extract(memo_text, 'C[0-9]+') END AS recipient_id,
         {_DONOR_KEY} AS donor_key
  FROM contributions),
latest AS (
  SELECT * FROM once AS old
  WHERE coalesce(trim(tran_id), '') = '' OR NOT EXISTS (
    SELECT 1 FROM once AS new
    WHERE new.cycle = old.cycle AND new.cmte_id IS NOT DISTINCT FROM old.cmte_id AND new.tran_id = old.tran_id
      AND new.amndt_ind = 'A'
      AND (new.file_num > old.file_num OR (new.file_num = old.file_num AND new.sub_id > old.sub_id)))),
sides AS (
  SELECT *, CASE WHEN cmte_id = '{CONDUIT}' THEN 'conduit' WHEN transaction_tp = '15E' THEN 'receipt' END AS side
  FROM latest),
numbered AS (
  SELECT *,
         count(*) FILTER (side = 'conduit') OVER (
           PARTITION BY cycle, recipient_id, donor_key, transaction_dt, transaction_amt) AS n_conduit,
         row_number() OVER (
           PARTITION BY cycle, recipient_id, donor_key, transaction_dt, transaction_amt, side ORDER BY sub_id) AS nth
  FROM sides)
SELECT * EXCLUDE (side, n_conduit, nth) FROM numbered
WHERE side IS DISTINCT FROM 'receipt' OR nth > n_conduit OR recipient_id IS NULL OR donor_key IS NULL
   OR transaction_dt IS NULL OR transaction_amt IS NULL"""

_GIFTS = f"""
settled AS ({SETTLED_CONTRIBUTIONS_SQL}),
gifts AS (SELECT * FROM settled WHERE (cycle, recipient_id) IN (SELECT (cycle, cmte_id) FROM committees))"""

_DISTRICT = _GIFTS + """,
zips AS ({{district_zip_list}}),
totals AS (
  SELECT donor_key, cycle, count(*) AS n_gifts, CAST(sum(transaction_amt) AS DECIMAL(28,2)) AS total
  FROM gifts WHERE donor_key IS NOT NULL AND substr(zip_code, 1, 5) IN (SELECT zip_code FROM zips)
  GROUP BY donor_key, cycle),
lifetime AS (SELECT donor_key, CAST(sum(total) AS DECIMAL(28,2)) AS total FROM totals GROUP BY donor_key)"""

_CAMPAIGN = f"campaign AS ({CAMPAIGN_TOTALS_SQL})"

CORRECTED_DONOR_TOTALS_SQL = f"""WITH {_DISTRICT},
shown AS ({{{{donor_cycle_profiles}}}})
SELECT t.donor_key, t.cycle, t.n_gifts, t.total, s.total AS report_total
FROM totals t LEFT JOIN shown s ON s.donor_key = t.donor_key AND s.cycle = t.cycle"""

DONORS_AT_LIMIT_SQL = f"""WITH {_GIFTS},
limits(cycle, most) AS (VALUES (2018, 2700.00), (2020, 2800.00)),
totals AS (
  SELECT donor_key, cycle, recipient_id, transaction_pgi AS election, CAST(sum(transaction_amt) AS DECIMAL(28,2)) AS total
  FROM gifts
  WHERE donor_key IS NOT NULL AND transaction_pgi IS NOT NULL
    AND (cycle, recipient_id) IN (SELECT (cycle, cmte_id) FROM committees WHERE cmte_tp IN ('H', 'S', 'P'))
  GROUP BY donor_key, cycle, recipient_id, transaction_pgi)
SELECT t.*, CAST(t.total - l.most AS DECIMAL(29,2)) AS excess FROM totals t JOIN limits l USING (cycle) WHERE t.total >= l.most"""

COMMITTEE_DONOR_RETENTION_SQL = f"""WITH {_GIFTS},
gave AS (SELECT DISTINCT cycle, recipient_id, donor_key FROM gifts WHERE donor_key IS NOT NULL AND transaction_amt > 0),
cycles AS (
  SELECT cycle, lead(cycle) OVER (ORDER BY cycle) AS next_cycle FROM (SELECT DISTINCT cycle FROM contributions)),
later AS (
  SELECT g.cycle, c.next_cycle, g.recipient_id,
         EXISTS (SELECT 1 FROM gave n WHERE n.cycle = c.next_cycle AND n.donor_key = g.donor_key
                 AND n.recipient_id = g.recipient_id) AS kept,
         EXISTS (SELECT 1 FROM gave n WHERE n.cycle = c.next_cycle AND n.donor_key = g.donor_key) AS active
  FROM gave g JOIN cycles c ON c.cycle = g.cycle WHERE c.next_cycle IS NOT NULL)
SELECT cycle, next_cycle, recipient_id, count(*) AS n_donors, count(*) FILTER (kept) AS n_kept,
       count(*) FILTER (active AND NOT kept) AS n_switched, count(*) FILTER (NOT active) AS n_stopped
FROM later GROUP BY cycle, next_cycle, recipient_id"""

DONOR_LIFECYCLE_SQL = f"""WITH {_DISTRICT},
cycles AS (SELECT cycle, lag(cycle) OVER (ORDER BY cycle) AS before FROM (SELECT DISTINCT cycle FROM contributions)),
firsts AS (SELECT donor_key, min(cycle) AS first FROM totals WHERE total > 0 GROUP BY donor_key),
amounts AS (
  SELECT f.donor_key, c.cycle, f.first, coalesce(greatest(a.total, 0), 0) AS amount, coalesce(greatest(b.total, 0), 0) AS earlier
  FROM firsts f JOIN cycles c ON c.cycle >= f.first
  LEFT JOIN totals a ON a.donor_key = f.donor_key AND a.cycle = c.cycle
  LEFT JOIN totals b ON b.donor_key = f.donor_key AND b.cycle = c.before)
SELECT donor_key, cycle,
       CASE WHEN cycle = first THEN 'new' WHEN amount > 0 AND earlier > 0 THEN 'kept' WHEN amount > 0 THEN 'returned'
            WHEN earlier > 0 THEN 'lapsed' ELSE 'gone' END AS status,
       CAST(amount AS DECIMAL(28,2)) AS amount,
       CASE WHEN cycle <> first THEN CAST(amount - earlier AS DECIMAL(29,2)) END AS change
FROM amounts"""

CAMPAIGN_DONOR_SOURCES_SQL = f"""WITH {_GIFTS}, {_CAMPAIGN},
zips AS ({{{{district_zip_list}}}}),
gave AS (
  SELECT recipient_id, donor_key, bool_or(substr(zip_code, 1, 5) IN (SELECT zip_code FROM zips)) AS nearby,
         donor_key IN (SELECT campaign_key FROM campaign WHERE campaign_key IS NOT NULL AND total_to_candidate > 0) AS giver
  FROM gifts WHERE donor_key IS NOT NULL AND transaction_amt > 0 GROUP BY recipient_id, donor_key),
overall AS (SELECT count(DISTINCT donor_key) FILTER (giver) / count(DISTINCT donor_key) AS share FROM gave)
SELECT recipient_id, count(*) AS n_donors, count(*) FILTER (giver) AS n_givers,
       count(*) FILTER (giver) / count(*) / nullif((SELECT share FROM overall), 0) AS lift,
       count(*) FILTER (nearby AND NOT giver) AS n_prospects
FROM gave GROUP BY recipient_id"""

COLLEAGUE_INTRODUCTIONS_SQL = f"""WITH {_DISTRICT}, {_CAMPAIGN},
jobs AS (
  SELECT DISTINCT donor_key, regexp_replace(trim({lower_key("employer")}, ' '), ' +', ' ', 'g') AS employer
  FROM settled WHERE donor_key IS NOT NULL AND employer IS NOT NULL),
known AS (
  SELECT * FROM jobs WHERE employer NOT IN ('', 'none', 'n/a', 'retired', 'not employed', 'unemployed', 'self',
                                            'self employed', 'self-employed', 'information requested')),
ranked AS (
  SELECT k.employer, k.donor_key, count(*) OVER (PARTITION BY k.employer) AS n_colleagues,
         row_number() OVER (PARTITION BY k.employer ORDER BY c.total_to_candidate DESC, k.donor_key) AS nth
  FROM known k JOIN campaign c ON c.campaign_key = k.donor_key WHERE c.total_to_candidate > 0)
SELECT k.donor_key, k.employer, r.n_colleagues, r.donor_key AS introducer, l.total
FROM known k JOIN lifetime l ON l.donor_key = k.donor_key JOIN ranked r ON r.employer = k.employer AND r.nth = 1
WHERE NOT EXISTS (SELECT 1 FROM campaign c WHERE c.campaign_key = k.donor_key)"""

PHONE_CALL_LIST_SQL = f"""WITH {_DISTRICT}, {_CAMPAIGN},
numbers AS (
  SELECT {lower_key("Zip || '+' || FirstName || '+' || LastName")} AS donor_key, Notes,
         regexp_replace(PreferredPhone, '[^0-9]', '', 'g') AS digits
  FROM contacts),
calls AS (
  SELECT right(digits, 10) AS phone, n.donor_key, Notes, l.total, c.total_to_candidate
  FROM numbers n JOIN lifetime l ON l.donor_key = n.donor_key LEFT JOIN campaign c ON c.campaign_key = n.donor_key
  WHERE regexp_full_match(digits, '1?[0-9]{{10}}')),
people AS (SELECT DISTINCT phone, donor_key, total, total_to_candidate FROM calls)
SELECT p.phone, list_sort(list(p.donor_key)) AS donor_keys, CAST(sum(p.total) AS DECIMAL(28,2)) AS total,
       CAST(sum(p.total_to_candidate) AS DECIMAL(28,2)) AS total_to_candidate,
       (SELECT coalesce(list_sort(list(DISTINCT c.Notes) FILTER (c.Notes IS NOT NULL)), []) FROM calls c
        WHERE c.phone = p.phone) AS notes
FROM people p GROUP BY p.phone"""

SETTLED_SQL = {
    "settled_contributions": SETTLED_CONTRIBUTIONS_SQL,
    "corrected_donor_totals": CORRECTED_DONOR_TOTALS_SQL,
    "donors_at_limit": DONORS_AT_LIMIT_SQL,
    "committee_donor_retention": COMMITTEE_DONOR_RETENTION_SQL,
    "donor_lifecycle": DONOR_LIFECYCLE_SQL,
    "campaign_donor_sources": CAMPAIGN_DONOR_SOURCES_SQL,
    "colleague_introductions": COLLEAGUE_INTRODUCTIONS_SQL,
    "phone_call_list": PHONE_CALL_LIST_SQL,
}


def settled_sql(name: str) -> str:
    """The reference statement for job ``name``, with its parts filled in."""
    text = SETTLED_SQL[name]
    for part in ("district_zip_list", "donor_cycle_profiles"):
        text = text.replace("{{" + part + "}}", reference_sql(part))
    return text
