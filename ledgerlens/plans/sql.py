"""SQL building blocks shared by the reference SQL statements of the jobs.

Each job module keeps plain SQL that states what the job returns, written
for an independent engine (DuckDB) over the raw tables registered as views
under their own names. The tests run both and compare the results.
"""

# The valid ledger: latest arrival per trans_id, codes trimmed and upper-cased,
# empty operation or purpose codes turned into NULL.
LEDGER_CTE = """
ledger AS (
    SELECT trans_id, account_id, date,
           upper(trim(type)) AS type,
           nullif(upper(trim(operation)), '') AS operation,
           amount, balance,
           nullif(upper(trim(k_symbol)), '') AS k_symbol,
           partner_bank, partner_account, memo, loaded_at
    FROM (SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY loaded_at DESC) AS rn
          FROM trans)
    WHERE rn = 1
)"""

# Spending category of a ledger row, first match wins.
GROUP_CASE = """CASE
        WHEN k_symbol IN ('DUCHOD', 'UROK') THEN 'Income'
        WHEN operation IN ('VYBER KARTOU', 'VYBER') THEN 'Withdrawal'
        WHEN k_symbol = 'UVER' THEN 'Loan Payment'
        WHEN k_symbol IN ('SIPO', 'POJISTNE') THEN 'Household & Bills'
        WHEN operation IN ('PREVOD Z UCTU', 'PREVOD NA UCET') THEN 'Bank Transfer'
        WHEN k_symbol IN ('SLUZBY', 'SANKC. UROK') THEN 'Other Expenses'
        ELSE 'Unknown' END"""

# Per-account totals over the ledger.
ACCOUNT_TOTALS_CTE = """
totals AS (
    SELECT account_id,
           count(*) AS total_transactions,
           CAST(round(coalesce(sum(CASE WHEN type = 'PRIJEM' THEN amount ELSE 0 END), 0)) AS BIGINT) AS total_inflows,
           CAST(round(coalesce(sum(CASE WHEN type = 'VYDAJ' THEN amount ELSE 0 END), 0)) AS BIGINT) AS total_outflows,
           max(balance) AS latest_balance,
           min(balance) AS min_balance
    FROM ledger WHERE account_id IS NOT NULL
    GROUP BY account_id
)"""

# Birth number pieces: trimmed, leading zero restored on five digits.
BIRTH_CTE = """
decoded AS (
    SELECT c.*,
           CASE WHEN regexp_full_match(trim(birth_number), '[0-9]{5}') THEN '0' || trim(birth_number)
                ELSE trim(birth_number) END AS bn
    FROM client c
),
born AS (
    SELECT d.*,
           CASE WHEN regexp_full_match(bn, '[0-9]{6}') THEN
               try_strptime(
                   CAST(CASE WHEN CAST(substr(bn, 1, 2) AS INT) > 25 THEN 1900 ELSE 2000 END
                        + CAST(substr(bn, 1, 2) AS INT) AS VARCHAR) || '-' ||
                   CAST(CASE WHEN CAST(substr(bn, 3, 2) AS INT) > 50 THEN CAST(substr(bn, 3, 2) AS INT) - 50
                        ELSE CAST(substr(bn, 3, 2) AS INT) END AS VARCHAR) || '-' ||
                   CAST(CAST(substr(bn, 5, 2) AS INT) AS VARCHAR), '%Y-%m-%d')::DATE
           END AS birth_date,
           CASE WHEN TRY_CAST(substr(bn, 3, 2) AS INT) >= 50 THEN 'female' ELSE 'male' END AS gender
    FROM decoded d
),
aged AS (
    SELECT b.*,
           CASE
               WHEN birth_date IS NULL THEN NULL
               WHEN age >= 65 THEN '65+'
               WHEN age >= 55 THEN '55-64'
               WHEN age >= 45 THEN '45-54'
               WHEN age >= 35 THEN '35-44'
               WHEN age >= 25 THEN '25-34'
               WHEN age >= 18 THEN '18-24'
               ELSE 'Under 18' END AS age_buckets
    FROM (SELECT *, (20250630 - (year(birth_date) * 10000 + month(birth_date) * 100 + day(birth_date))) // 10000 AS age
          FROM born) b
)"""


def with_ledger(body: str, *ctes: str) -> str:
    """A statement whose WITH clause starts with the ledger CTE."""
    return "WITH " + ",".join((LEDGER_CTE,) + ctes) + "\n" + body
