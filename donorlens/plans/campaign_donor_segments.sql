-- Recency, frequency and amount of each campaign donor: every donor counts the strictly worse ones.
WITH keyed AS (
  SELECT lower(replace(Donor_ZIP || '+' || Donor_First_Name || '+' || Donor_Last_Name, 'İ', 'i' || chr(775))) AS campaign_key,
         CAST(Receipt_Date AS DATE) AS day, Amount
  FROM campaign_gifts WHERE Amount > 0),
donors AS (
  SELECT campaign_key, max(day) AS last_gift, count(*) AS n_gifts, CAST(sum(Amount) AS DECIMAL(28,2)) AS total
  FROM keyed WHERE campaign_key IS NOT NULL GROUP BY campaign_key)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_gift) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY n_gifts) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY total) - 1) // count(*) OVER () AS INTEGER) AS amount_score
FROM donors
