"""Reference SQL for the jobs, in the DuckDB dialect.

Each statement reads the collection's tables as views named after them
and states, in plain SQL over the whole tables, what the job of the same
name returns.  The tests run both and compare the rows.  Orderings are
written with ``NULLS FIRST`` everywhere because that is the library's
fixed order; joins of children use ``=`` (a null key part matches
nothing) and key comparisons between documents use ``IS NOT DISTINCT
FROM`` (nulls equal).
"""

from __future__ import annotations


def _nf(cols) -> str:
    return ", ".join(f"{c} NULLS FIRST" for c in cols)


def _child_join(alias: str, table: str) -> str:
    return (f"LEFT JOIN {table} {alias} ON {alias}.policy_no = p.policy_no "
            f"AND {alias}.owning_location = p.owning_location")


def _same_key(a: str, b: str) -> str:
    return (f"{a}.policyNo IS NOT DISTINCT FROM {b}.policyNo "
            f"AND {a}.owningLocation IS NOT DISTINCT FROM {b}.owningLocation")


#: The five-table flat extract with its 21 renamed columns.
FLAT_FIVE_TABLES = f"""
SELECT p.policy_no AS policyNo, p.owning_location AS owningLocation, p.policy_type AS policyType,
       p.issue_date AS issueDate, p.maturity_date AS maturityDate, p.sum_assured AS sumAssured,
       n.nominee_name AS nomineeName, n.relationship AS relationship, n.nominee_age AS nomineeAge,
       n.key_tail AS nkeyTail, r.key_tail AS rkeyTail, r.rider_type AS riderType,
       r.rider_sum_assured AS riderSumAssured, r.rider_premium AS riderPremium,
       a.annuity_frequency AS annuityFrequency, a.annuity_type AS annuityType, a.annuity_amount AS annuityAmount,
       b.bank_name AS bankName, b.account_number AS accountNumber, b.ifsc_code AS ifscCode,
       b.account_holder_name AS accountHolderName
FROM policy p
{_child_join('n', 'nominee')}
{_child_join('r', 'rider')}
{_child_join('a', 'annuity')}
{_child_join('b', 'bank')}
"""

#: The six-table extract: the five-table rows repeated per holder.
FLAT_SIX_TABLES = FLAT_FIVE_TABLES.replace("FROM policy p\n", "FROM policy p\n" + _child_join("h", "holder") + "\n", 1)

_ATTRS = ["policyNo", "owningLocation", "policyType", "issueDate", "maturityDate", "sumAssured", "bankName",
          "accountNumber", "ifscCode", "accountHolderName", "annuityFrequency", "annuityType", "annuityAmount"]
_NOMINEE_VALUE = "{'nomineeName': nomineeName, 'relationship': relationship, 'nomineeAge': nomineeAge, 'keyTail': nkeyTail}"
_NOMINEE_KEY = "{'nomineeName': nomineeName, 'relationship': relationship, 'age': nomineeAge, 'keyTail': nkeyTail}"
_RIDER = ("{'riderKeyTail': rkeyTail, 'riderType': riderType, 'riderSumAssured': riderSumAssured, "
          "'riderPremium': riderPremium}")
_NOMINEE_ORDER = _nf(["nkeyTail", "nomineeName", "relationship", "nomineeAge"])
_RIDER_ORDER = _nf(["rkeyTail", "riderType", "riderSumAssured", "riderPremium"])
_ATTR_ON = " AND ".join(f"g.{c} IS NOT DISTINCT FROM x.{c}" for c in _ATTRS)


def _collect_by_value(flat: str, name: str, element: str, fields: str, order: str) -> str:
    return f"""
WITH flat AS ({flat}),
d AS (SELECT DISTINCT {', '.join(_ATTRS)}, {fields} FROM flat)
SELECT {', '.join(_ATTRS)}, list({element} ORDER BY {order}) AS {name}
FROM d GROUP BY ALL
"""


def _by_value(flat: str) -> str:
    """By-value documents of a flat relation."""
    nominee_fields = "nomineeName, relationship, nomineeAge, nkeyTail"
    rider_fields = "rkeyTail, riderType, riderSumAssured, riderPremium"
    return f"""
WITH flat AS ({flat}),
g AS (SELECT DISTINCT {', '.join(_ATTRS)} FROM flat),
nd AS (SELECT DISTINCT {', '.join(_ATTRS)}, {nominee_fields} FROM flat),
ns AS (SELECT {', '.join(_ATTRS)}, list({_NOMINEE_VALUE} ORDER BY {_NOMINEE_ORDER}) AS nomineeDetails
       FROM nd GROUP BY ALL),
rd AS (SELECT DISTINCT {', '.join(_ATTRS)}, {rider_fields} FROM flat),
rs AS (SELECT {', '.join(_ATTRS)}, list({_RIDER} ORDER BY {_RIDER_ORDER}) AS riderDetails
       FROM rd GROUP BY ALL)
SELECT g.policyNo, g.owningLocation, g.policyType, g.issueDate, g.maturityDate, g.sumAssured,
       (SELECT x.nomineeDetails FROM ns x WHERE {_ATTR_ON}) AS nomineeDetails,
       (SELECT x.riderDetails FROM rs x WHERE {_ATTR_ON}) AS riderDetails,
       {{'bankName': g.bankName, 'accountNumber': g.accountNumber, 'ifscCode': g.ifscCode,
        'accountHolderName': g.accountHolderName}} AS neftDetails,
       {{'annuityFrequency': g.annuityFrequency, 'annuityType': g.annuityType,
        'annuityAmount': g.annuityAmount}} AS annuityDetails
FROM g
"""


_FLAT_ORDER = _nf(["policyType", "issueDate", "maturityDate", "sumAssured", "annuityFrequency", "annuityType",
                   "annuityAmount", "bankName", "accountNumber", "ifscCode", "accountHolderName", "nkeyTail",
                   "nomineeName", "relationship", "nomineeAge", "rkeyTail", "riderType", "riderSumAssured",
                   "riderPremium"])
_FLAT_COLUMNS = ("policyNo, owningLocation, policyType, issueDate, maturityDate, sumAssured, nomineeName, "
                 "relationship, nomineeAge, nkeyTail, rkeyTail, riderType, riderSumAssured, riderPremium, "
                 "annuityFrequency, annuityType, annuityAmount, bankName, accountNumber, ifscCode, accountHolderName")


def _first_row(flat: str) -> str:
    return f"""
WITH flat AS ({flat}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY policyNo, owningLocation ORDER BY {_FLAT_ORDER}) AS rn
           FROM flat)
SELECT {_FLAT_COLUMNS} FROM ranked WHERE rn = 1
"""


def _by_key_array(flat: str, name: str, tail: str, element: str, others: list[str]) -> str:
    return f"""
WITH flat AS ({flat}),
k AS (SELECT DISTINCT policyNo, owningLocation FROM flat),
c AS (SELECT *, row_number() OVER (PARTITION BY policyNo, owningLocation, {tail} ORDER BY {_nf(others)}) AS rn
      FROM flat WHERE {tail} IS NOT NULL AND {tail} <> 0),
a AS (SELECT policyNo, owningLocation, list({element} ORDER BY {tail}) AS {name} FROM c WHERE rn = 1 GROUP BY ALL)
SELECT k.policyNo, k.owningLocation, coalesce(a.{name}, []) AS {name}
FROM k LEFT JOIN a ON a.policyNo IS NOT DISTINCT FROM k.policyNo
                  AND a.owningLocation IS NOT DISTINCT FROM k.owningLocation
"""


def _by_key(flat: str) -> str:
    """By-key documents of a flat relation."""
    nominees = _by_key_array(flat, "nomineeDetails", "nkeyTail", _NOMINEE_KEY, ["nomineeName", "relationship", "nomineeAge"])
    riders = _by_key_array(flat, "riderDetails", "rkeyTail", _RIDER, ["riderType", "riderSumAssured", "riderPremium"])
    return f"""
WITH f AS ({_first_row(flat)}), n AS ({nominees}), r AS ({riders})
SELECT f.policyNo, f.owningLocation, f.policyType, CAST(f.issueDate AS TIMESTAMP) AS issueDate,
       CAST(f.maturityDate AS TIMESTAMP) AS maturityDate, f.sumAssured,
       n.nomineeDetails, r.riderDetails,
       {{'annuityFrequency': f.annuityFrequency, 'annuityType': f.annuityType,
        'annuityAmount': f.annuityAmount}} AS annuityDetails,
       {{'bankName': f.bankName, 'accountNumber': f.accountNumber, 'ifscCode': f.ifscCode,
        'accountHolderName': f.accountHolderName}} AS neftDetails
FROM f JOIN n ON {_same_key('n', 'f')} JOIN r ON {_same_key('r', 'f')}
"""


#: By-key documents straight from the tables: least rows per table, per-tail children.
BY_KEY_DOCUMENTS = f"""
WITH hdr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_no, owning_location
                 ORDER BY {_nf(['policy_type', 'issue_date', 'maturity_date', 'sum_assured'])}) AS rn FROM policy)
             WHERE rn = 1),
ann AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_no, owning_location
                 ORDER BY {_nf(['annuity_frequency', 'annuity_type', 'annuity_amount'])}) AS rn FROM annuity)
        WHERE rn = 1),
bnk AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_no, owning_location
                 ORDER BY {_nf(['bank_name', 'account_number', 'ifsc_code', 'account_holder_name'])}) AS rn FROM bank)
        WHERE rn = 1),
nom AS (SELECT policy_no, owning_location,
               list({{'nomineeName': nominee_name, 'relationship': relationship, 'age': nominee_age,
                     'keyTail': key_tail}} ORDER BY key_tail) AS nomineeDetails
        FROM (SELECT *, row_number() OVER (PARTITION BY policy_no, owning_location, key_tail
                 ORDER BY {_nf(['nominee_name', 'relationship', 'nominee_age'])}) AS rn
              FROM nominee WHERE key_tail IS NOT NULL AND key_tail <> 0)
        WHERE rn = 1 GROUP BY ALL),
rid AS (SELECT policy_no, owning_location,
               list({{'riderKeyTail': key_tail, 'riderType': rider_type, 'riderSumAssured': rider_sum_assured,
                     'riderPremium': rider_premium}} ORDER BY key_tail) AS riderDetails
        FROM (SELECT *, row_number() OVER (PARTITION BY policy_no, owning_location, key_tail
                 ORDER BY {_nf(['rider_type', 'rider_sum_assured', 'rider_premium'])}) AS rn
              FROM rider WHERE key_tail IS NOT NULL AND key_tail <> 0)
        WHERE rn = 1 GROUP BY ALL)
SELECT h.policy_no AS policyNo, h.owning_location AS owningLocation, h.policy_type AS policyType,
       CAST(h.issue_date AS TIMESTAMP) AS issueDate, CAST(h.maturity_date AS TIMESTAMP) AS maturityDate,
       h.sum_assured AS sumAssured,
       coalesce(n.nomineeDetails, []) AS nomineeDetails, coalesce(r.riderDetails, []) AS riderDetails,
       {{'annuityFrequency': a.annuity_frequency, 'annuityType': a.annuity_type,
        'annuityAmount': a.annuity_amount}} AS annuityDetails,
       {{'bankName': b.bank_name, 'accountNumber': b.account_number, 'ifscCode': b.ifsc_code,
        'accountHolderName': b.account_holder_name}} AS neftDetails
FROM hdr h
LEFT JOIN nom n ON n.policy_no = h.policy_no AND n.owning_location = h.owning_location
LEFT JOIN rid r ON r.policy_no = h.policy_no AND r.owning_location = h.owning_location
LEFT JOIN ann a ON a.policy_no = h.policy_no AND a.owning_location = h.owning_location
LEFT JOIN bnk b ON b.policy_no = h.policy_no AND b.owning_location = h.owning_location
"""

#: By-value documents of the five-table extract.
BY_VALUE_DOCUMENTS = _by_value(FLAT_FIVE_TABLES)

_TARGET_COLUMNS = ["policyNo", "owningLocation", "policyType", "issueDate", "maturityDate", "sumAssured",
                   "nomineeDetails", "riderDetails", "annuityDetails", "neftDetails"]


def _merge(incoming: str, outcome: bool = False) -> str:
    """Upsert of one-per-key incoming documents into policy_master, nulls-equal keys."""
    cols = ",\n       ".join(f"CASE WHEN i._in THEN i.{c} ELSE t.{c} END AS {c}" for c in _TARGET_COLUMNS)
    extra = ""
    if outcome:
        differs = " OR ".join(f"i.{c} IS DISTINCT FROM t.{c}" for c in _TARGET_COLUMNS[2:])
        extra = f""",
       CASE WHEN t._in IS NULL THEN 'inserted' WHEN i._in IS NULL THEN 'kept'
            WHEN {differs} THEN 'updated' ELSE 'unchanged' END AS outcome"""
    return f"""
WITH i AS (SELECT *, true AS _in FROM ({incoming})),
t AS (SELECT *, true AS _in FROM policy_master)
SELECT {cols},
       t.remarks AS remarks{extra}
FROM t FULL OUTER JOIN i ON {_same_key('i', 't')}
"""


def _nulls_first_list(col: str, fields: list[str]) -> str:
    """A sort key for a list of structs that orders null fields first at every level."""
    parts = ", ".join(f"'n{i}': x.{f} IS NOT NULL, 'v{i}': x.{f}" for i, f in enumerate(fields))
    return f"list_transform({col}, lambda x: {{{parts}}}) NULLS FIRST"


def _least_per_key(docs: str) -> str:
    order = ", ".join([
        _nf(["policyType", "issueDate", "maturityDate", "sumAssured"]),
        _nulls_first_list("nomineeDetails", ["nomineeName", "relationship", "age", "keyTail"]),
        _nulls_first_list("riderDetails", ["riderKeyTail", "riderType", "riderSumAssured", "riderPremium"]),
        _nf([f"annuityDetails.{f}" for f in ["annuityFrequency", "annuityType", "annuityAmount"]]),
        _nf([f"neftDetails.{f}" for f in ["bankName", "accountNumber", "ifscCode", "accountHolderName"]]),
    ])
    return f"""
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policyNo, owningLocation ORDER BY {order}) AS rn
                            FROM ({docs})) WHERE rn = 1
"""


def _value_to_target(docs: str) -> str:
    return f"""
SELECT policyNo, owningLocation, policyType, CAST(issueDate AS TIMESTAMP) AS issueDate,
       CAST(maturityDate AS TIMESTAMP) AS maturityDate, sumAssured,
       list_transform(nomineeDetails, lambda x: {{'nomineeName': x.nomineeName, 'relationship': x.relationship,
                                            'age': x.nomineeAge, 'keyTail': x.keyTail}}) AS nomineeDetails,
       riderDetails, annuityDetails, neftDetails
FROM ({docs})
"""


def _batches(docs: str) -> str:
    return f"""
SELECT *, CAST(floor((row_number() OVER (ORDER BY policyNo NULLS FIRST, owningLocation NULLS FIRST) - 1)
                     / 10000) + 1 AS BIGINT) AS batch
FROM ({docs})
"""


def _metrics(docs: str) -> str:
    return f"""
WITH b AS ({_batches(docs)}),
m AS ({_merge('SELECT * FROM b', outcome=True).replace('t.remarks AS remarks', 't.remarks AS remarks, i.batch AS batch')})
SELECT batch, CAST(count(*) FILTER (WHERE outcome = 'inserted') AS BIGINT) AS inserted,
       CAST(count(*) FILTER (WHERE outcome = 'updated') AS BIGINT) AS updated
FROM m WHERE batch IS NOT NULL GROUP BY batch
"""


_PARSE_LOG = r"""
WITH raw AS (SELECT log_file, line,
                    regexp_matches(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} \| ') AS head_ok,
                    string_split(substr(line, 27), ' | ') AS parts,
                    try_strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S,%g') AS t
             FROM load_log),
ok AS (SELECT *, head_ok AND len(parts) = 3 AND t IS NOT NULL AS ok, parts[3] AS msg FROM raw)
SELECT log_file, line,
       CASE WHEN ok THEN t END AS ts,
       CASE WHEN ok THEN parts[1] END AS level,
       CASE WHEN ok THEN parts[2] END AS logger,
       CASE WHEN NOT ok THEN NULL
            WHEN regexp_matches(msg, '^Batch \d+: Inserted=\d+, Updated=\d+$') THEN 'batch'
            WHEN msg = 'No data to load' THEN 'empty'
            WHEN regexp_matches(msg, '^.+? error: .+$') THEN 'error'
            ELSE 'other' END AS kind,
       CASE WHEN ok AND regexp_matches(msg, '^Batch \d+: Inserted=\d+, Updated=\d+$')
            THEN TRY_CAST(regexp_extract(msg, '^Batch (\d+):', 1) AS BIGINT) END AS batch,
       CASE WHEN ok AND regexp_matches(msg, '^Batch \d+: Inserted=\d+, Updated=\d+$')
            THEN TRY_CAST(regexp_extract(msg, 'Inserted=(\d+),', 1) AS BIGINT) END AS inserted,
       CASE WHEN ok AND regexp_matches(msg, '^Batch \d+: Inserted=\d+, Updated=\d+$')
            THEN TRY_CAST(regexp_extract(msg, 'Updated=(\d+)$', 1) AS BIGINT) END AS updated,
       CASE WHEN ok AND NOT regexp_matches(msg, '^Batch \d+: Inserted=\d+, Updated=\d+$')
                 AND msg <> 'No data to load' AND regexp_matches(msg, '^.+? error: .+$')
            THEN regexp_extract(msg, '^.+? error: (.+)$', 1) END AS error_class
FROM ok
"""

_PARSED_UNIQUE = f"""
SELECT * FROM ({_PARSE_LOG.replace('FROM load_log', 'FROM (SELECT DISTINCT log_file, line FROM load_log)')})
WHERE kind IS NOT NULL
"""

_DAILY_TOTALS = f"""
SELECT CAST(ts AS DATE) AS day,
       CAST(count(*) FILTER (WHERE kind = 'batch') AS BIGINT) AS batches,
       CAST(coalesce(sum(inserted), 0) AS BIGINT) AS inserted,
       CAST(coalesce(sum(updated), 0) AS BIGINT) AS updated,
       CAST(count(*) FILTER (WHERE kind = 'empty') AS BIGINT) AS empty_loads,
       CAST(count(*) FILTER (WHERE kind = 'error') AS BIGINT) AS errors
FROM ({_PARSED_UNIQUE}) GROUP BY ALL
"""

_VALID_INCOMING = f"SELECT * FROM ({BY_KEY_DOCUMENTS}) WHERE owningLocation IS NOT NULL"


def _profile(table: str, cols: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS key_count,
       CAST(coalesce(sum(n) FILTER (WHERE policy_no IS NULL OR owning_location IS NULL), 0) AS BIGINT) AS null_key_rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys,
       CAST(sum(n) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table})) AS BIGINT) AS repeated_rows
FROM (SELECT policy_no, owning_location, count(*) AS n FROM {table} GROUP BY ALL)
"""


_SOURCE_COLUMNS = {
    "policy": "*", "holder": "*", "nominee": "*", "rider": "*", "annuity": "*", "bank": "*",
}
_CHILDREN = ["holder", "nominee", "rider", "annuity", "bank"]


def _orphans(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, c.policy_no, c.owning_location, CAST(count(*) AS BIGINT) AS rows
FROM {table} c WHERE NOT EXISTS (SELECT 1 FROM policy p WHERE p.policy_no = c.policy_no
                                  AND p.owning_location = c.owning_location)
GROUP BY ALL
"""


def _missing(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS policies_without
FROM (SELECT DISTINCT policy_no, owning_location FROM policy) p
WHERE NOT EXISTS (SELECT 1 FROM {table} c WHERE c.policy_no = p.policy_no AND c.owning_location = p.owning_location)
"""


def _hygiene(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, c.policy_no, c.owning_location, p.owning_location AS matched_location,
       CAST(count(*) AS BIGINT) AS rows
FROM {table} c
JOIN (SELECT DISTINCT policy_no, owning_location FROM policy WHERE owning_location IS NOT NULL) p
  ON p.policy_no = c.policy_no AND upper(trim(c.owning_location)) = p.owning_location
WHERE c.owning_location IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM policy q WHERE q.policy_no = c.policy_no AND q.owning_location = c.owning_location)
GROUP BY ALL
"""


def _quarantine(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, c.policy_no, c.owning_location, c.key_tail,
       CASE WHEN NOT EXISTS (SELECT 1 FROM policy p WHERE p.policy_no = c.policy_no
                             AND p.owning_location = c.owning_location) THEN 'orphan'
            ELSE 'absent_tail' END AS reason
FROM {table} c
WHERE NOT EXISTS (SELECT 1 FROM policy p WHERE p.policy_no = c.policy_no AND p.owning_location = c.owning_location)
   OR c.key_tail IS NULL OR c.key_tail = 0
"""


def _draw(tag: str, *key: str) -> str:
    parts = " || ':' || ".join(f"CAST({k} AS VARCHAR)" for k in key)
    return f"CAST(('0x' || substr(md5('42:{tag}:' || {parts}), 1, 8)) AS BIGINT)"


_GEN_POLICY = f"""
SELECT CAST(range AS INTEGER) AS policy_no,
       ['CHN', 'BLR', 'DEL', 'MUM'][CAST(range % 4 AS INTEGER) + 1] AS owning_location,
       'Active' AS policy_type, DATE '2022-01-01' AS issue_date, DATE '2042-01-01' AS maturity_date,
       CAST({_draw('sum_assured', 'range')} % 1000000 AS INTEGER) AS sum_assured
FROM range((SELECT count(*) FROM policy))
"""


def _gen_children(tag: str, most: int) -> str:
    return f"""
SELECT p.*, t.key_tail FROM ({_GEN_POLICY}) p,
     LATERAL (SELECT CAST(range AS BIGINT) AS key_tail
              FROM range(1, {_draw(tag, 'p.policy_no')} % {most} + 2)) t
"""


def _heavy(table: str) -> str:
    present = f"(SELECT count(*) FROM {table} WHERE policy_no IS NOT NULL AND owning_location IS NOT NULL)"
    return f"""
SELECT '{table}' AS table_name, policy_no, owning_location, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) AS DOUBLE) / {present} AS share,
       CAST(ceil(count(*) / 50000) AS INTEGER) AS splits
FROM {table} WHERE policy_no IS NOT NULL AND owning_location IS NOT NULL GROUP BY ALL
HAVING count(*) >= 0.001 * {present}
"""


_CHANGED_DOCUMENTS = f"""
WITH touched AS (
  SELECT policy_no, owning_location FROM policy WHERE updated_at > TIMESTAMP '2026-06-01 00:00:00'
  UNION SELECT policy_no, owning_location FROM nominee WHERE updated_at > TIMESTAMP '2026-06-01 00:00:00'
  UNION SELECT policy_no, owning_location FROM rider WHERE updated_at > TIMESTAMP '2026-06-01 00:00:00'
  UNION SELECT policy_no, owning_location FROM annuity WHERE updated_at > TIMESTAMP '2026-06-01 00:00:00'
  UNION SELECT policy_no, owning_location FROM bank WHERE updated_at > TIMESTAMP '2026-06-01 00:00:00')
SELECT d.* FROM ({BY_KEY_DOCUMENTS}) d
WHERE EXISTS (SELECT 1 FROM touched t WHERE t.policy_no IS NOT DISTINCT FROM d.policyNo
                                        AND t.owning_location IS NOT DISTINCT FROM d.owningLocation)
"""

_LOAD_RUNS = f"""
WITH p AS ({_PARSED_UNIQUE}),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY log_file ORDER BY ts) IS NULL
                      OR ts - lag(ts) OVER (PARTITION BY log_file ORDER BY ts) > INTERVAL 60 SECOND
                     THEN 1 ELSE 0 END AS starts FROM p),
r AS (SELECT *, sum(starts) OVER (PARTITION BY log_file ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM g)
SELECT log_file, min(ts) AS run_start, max(ts) AS run_end, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE kind = 'batch') AS BIGINT) AS batches,
       CAST(coalesce(sum(inserted), 0) AS BIGINT) AS inserted, CAST(coalesce(sum(updated), 0) AS BIGINT) AS updated,
       CAST(count(*) FILTER (WHERE kind = 'empty') AS BIGINT) AS empty,
       CAST(count(*) FILTER (WHERE kind = 'error') AS BIGINT) AS errors
FROM r GROUP BY log_file, run
"""

_OUTAGES = f"""
WITH r AS (SELECT *, errors > 0 AS failed FROM ({_LOAD_RUNS}) WHERE errors > 0 OR batches > 0),
f AS (SELECT r.*, (SELECT min(s.run_start) FROM r s WHERE s.log_file = r.log_file AND NOT s.failed
                   AND s.run_start > r.run_start) AS next_start FROM r WHERE failed),
o AS (SELECT log_file, next_start, min(run_start) AS outage_start, count(*) AS failed_runs,
             CAST(sum(errors) AS BIGINT) AS errors FROM f GROUP BY ALL)
SELECT o.log_file, outage_start, failed_runs, o.errors, s.run_end AS recovered_at,
       CAST(floor(epoch_us(s.run_end - outage_start) / 1000000) AS BIGINT) AS outage_seconds
FROM o LEFT JOIN r s ON s.log_file = o.log_file AND s.run_start = o.next_start
"""

_HOLDERS = f"""
WITH p AS (SELECT policy_no, owning_location, policy_type, sum_assured,
                  row_number() OVER (PARTITION BY policy_no, owning_location
                                     ORDER BY {_nf(['policy_type', 'issue_date', 'maturity_date', 'sum_assured'])}) AS rn
           FROM policy),
h AS (SELECT trim(regexp_replace(customer_name, ' +', ' ', 'g')) AS name, h.dob, p.*
      FROM holder h JOIN p ON p.policy_no = h.policy_no AND p.owning_location = h.owning_location AND p.rn = 1),
g AS (SELECT lower(name) AS person, dob, min(name) AS name, policy_no, owning_location, policy_type, sum_assured
      FROM h WHERE name <> '' AND dob IS NOT NULL GROUP BY ALL)
SELECT min(name) AS customerName, CAST(dob AS TIMESTAMP) AS dob,
       list({{'policyNo': policy_no, 'owningLocation': owning_location, 'policyType': policy_type,
             'sumAssured': sum_assured}} ORDER BY policy_no, owning_location) AS policies,
       CAST(sum(sum_assured) AS DECIMAL(25,2)) AS totalSumAssured
FROM g GROUP BY person, dob
"""

_MASKED = """
SELECT * REPLACE (
  list_transform(nomineeDetails, lambda x: {'nomineeName': sha256('s1' || x.nomineeName), 'relationship': x.relationship,
                                            'age': x.age, 'keyTail': x.keyTail}) AS nomineeDetails,
  {'bankName': neftDetails.bankName, 'accountNumber': sha256('s1' || neftDetails.accountNumber),
   'ifscCode': neftDetails.ifscCode, 'accountHolderName': sha256('s1' || neftDetails.accountHolderName)} AS neftDetails,
  CAST(NULL AS VARCHAR) AS remarks)
FROM policy_master
"""

_PARTS = f"""
WITH d AS (SELECT *, row_number() OVER () AS doc FROM ({_merge(BY_KEY_DOCUMENTS)})),
e AS (SELECT doc, 0 AS arr, generate_subscripts(nomineeDetails, 1) AS pos, unnest(nomineeDetails) AS n, NULL AS r FROM d
      UNION ALL SELECT doc, 1, generate_subscripts(riderDetails, 1), NULL, unnest(riderDetails) FROM d),
s AS (SELECT *, 128 + coalesce(strlen(n.nomineeName), 0) + coalesce(strlen(n.relationship), 0)
                + coalesce(strlen(r.riderType), 0) AS size FROM e),
p AS (SELECT *, CAST((sum(size) OVER (PARTITION BY doc ORDER BY arr, pos) - size) // 10000 AS BIGINT) AS part FROM s),
g AS (SELECT doc, part, coalesce(list(n ORDER BY pos) FILTER (WHERE arr = 0), []) AS nominees,
             coalesce(list(r ORDER BY pos) FILTER (WHERE arr = 1), []) AS riders FROM p GROUP BY ALL
      UNION ALL SELECT doc, 0, [], [] FROM d WHERE len(nomineeDetails) + len(riderDetails) = 0)
SELECT policyNo, owningLocation, part, {', '.join(f'CASE WHEN part = 0 THEN {c} END AS {c}' for c in _TARGET_COLUMNS[2:6])},
       nominees AS nomineeDetails, riders AS riderDetails,
       {', '.join(f'CASE WHEN part = 0 THEN {c} END AS {c}' for c in [*_TARGET_COLUMNS[8:], 'remarks'])}
FROM g JOIN d USING (doc)
"""

_VERSIONS = f"""
WITH m AS ({_merge(BY_KEY_DOCUMENTS, outcome=True)})
SELECT * EXCLUDE (outcome), CASE WHEN outcome IN ('inserted', 'updated') THEN TIMESTAMP '2026-12-31' END AS validFrom,
       CAST(NULL AS TIMESTAMP) AS validTo FROM m
UNION ALL
SELECT t.*, NULL, TIMESTAMP '2026-12-31' FROM policy_master t JOIN m ON {_same_key('m', 't')} WHERE m.outcome = 'updated'
"""

_RESTORED = """
WITH n AS (SELECT *, unnest(nomineeDetails) AS e FROM policy_master),
r AS (SELECT *, unnest(riderDetails) AS e FROM policy_master),
rows AS (
  SELECT 'policy' AS table_name, policyNo AS policy_no, owningLocation AS owning_location, policyType AS policy_type,
         CAST(issueDate AS DATE) AS issue_date, CAST(maturityDate AS DATE) AS maturity_date, sumAssured AS sum_assured
  FROM policy_master
  UNION ALL BY NAME
  SELECT 'nominee' AS table_name, policyNo AS policy_no, owningLocation AS owning_location, e.nomineeName AS nominee_name,
         e.relationship AS relationship, e.age AS nominee_age, e.keyTail AS key_tail FROM n
  UNION ALL BY NAME
  SELECT 'rider' AS table_name, policyNo AS policy_no, owningLocation AS owning_location, e.riderKeyTail AS key_tail,
         e.riderType AS rider_type, e.riderSumAssured AS rider_sum_assured, e.riderPremium AS rider_premium FROM r
  UNION ALL BY NAME
  SELECT 'annuity' AS table_name, policyNo AS policy_no, owningLocation AS owning_location,
         annuityDetails.annuityFrequency AS annuity_frequency, annuityDetails.annuityType AS annuity_type,
         annuityDetails.annuityAmount AS annuity_amount FROM policy_master
  WHERE annuity_frequency IS NOT NULL OR annuity_type IS NOT NULL OR annuity_amount IS NOT NULL
  UNION ALL BY NAME
  SELECT 'bank' AS table_name, policyNo AS policy_no, owningLocation AS owning_location, neftDetails.bankName AS bank_name,
         neftDetails.accountNumber AS account_number, neftDetails.ifscCode AS ifsc_code,
         neftDetails.accountHolderName AS account_holder_name FROM policy_master
  WHERE bank_name IS NOT NULL OR account_number IS NOT NULL OR ifsc_code IS NOT NULL OR account_holder_name IS NOT NULL)
SELECT *, TIMESTAMP '2026-12-31' AS updated_at FROM rows
"""


def _fates(table: str, values: str, amount: str = "NULL", tail: str | None = None) -> str:
    """Every row of a table with its fate: windows rank the rows of each place."""
    place = f"PARTITION BY c.policy_no, c.owning_location{f', {tail}' if tail else ''} ORDER BY {_nf(values.split())}"
    orphan = "false" if table == "policy" else "k.policy_no IS NULL"
    return f"""SELECT '{table}' AS table_name, CAST({amount} AS DECIMAL(15,2)) AS amount,
       CASE WHEN {orphan} THEN 'orphan' WHEN {f'coalesce({tail}, 0) = 0' if tail else 'false'} THEN 'absent_tail'
            WHEN row_number() OVER ({place}) = 1 THEN 'stored' WHEN rank() OVER ({place}) = 1 THEN 'repeat'
            ELSE 'superseded' END AS fate
FROM {table} c LEFT JOIN (SELECT DISTINCT policy_no, owning_location FROM policy) k
  ON c.policy_no = k.policy_no AND c.owning_location = k.owning_location"""


_CONTROL_TOTALS = f"""
WITH f AS ({_fates('policy', 'policy_type issue_date maturity_date sum_assured', 'sum_assured')}
UNION ALL {_fates('nominee', 'nominee_name relationship nominee_age', tail='key_tail')}
UNION ALL {_fates('rider', 'rider_type rider_sum_assured rider_premium', 'rider_sum_assured', 'key_tail')}
UNION ALL {_fates('annuity', 'annuity_frequency annuity_type annuity_amount', 'annuity_amount')}
UNION ALL {_fates('bank', 'bank_name account_number ifsc_code account_holder_name')})
SELECT table_name, fate, count(*) AS rows, CAST(sum(amount) AS DECIMAL(25,2)) AS amount FROM f GROUP BY ALL
"""

_BOOK = """
WITH d AS (SELECT row_number() OVER () AS doc, year(issueDate) AS issueYear, * FROM policy_master),
e AS (SELECT doc, unnest(riderDetails) AS r FROM d),
s AS (SELECT doc, sum(r.riderSumAssured) AS assured, sum(r.riderPremium) AS premium FROM e GROUP BY doc)
SELECT CAST(3 - bit_count(GROUPING(owningLocation, policyType, issueYear)) AS INTEGER) AS level,
       owningLocation, policyType, CAST(issueYear AS INTEGER) AS issueYear, count(*) AS documents,
       CAST(sum(sumAssured) AS DECIMAL(25,2)) AS sumAssured, CAST(sum(len(nomineeDetails)) AS BIGINT) AS nominees,
       CAST(sum(len(riderDetails)) AS BIGINT) AS riders, CAST(sum(assured) AS DECIMAL(25,2)) AS riderSumAssured,
       CAST(sum(premium) AS DECIMAL(25,2)) AS riderPremium
FROM d LEFT JOIN s USING (doc) GROUP BY ROLLUP (owningLocation, policyType, issueYear)
"""


#: Reference SQL by job name.
ORACLE_SQL: dict[str, str] = {
    "left_join_five_tables": FLAT_FIVE_TABLES,
    "left_join_six_tables": FLAT_SIX_TABLES,
    "stage_extract": FLAT_FIVE_TABLES,
    "nest_tables_by_key": BY_KEY_DOCUMENTS,
    "stream_nest_by_key": BY_KEY_DOCUMENTS,
    "nest_tables_by_value": BY_VALUE_DOCUMENTS,
    "migrate_by_value": BY_VALUE_DOCUMENTS,
    "migrate_staged": BY_VALUE_DOCUMENTS,
    "stage_transform": _by_value("SELECT * FROM policy_extract"),
    "nest_by_value": _by_value("SELECT * FROM policy_extract"),
    "nest_by_key": _by_key("SELECT * FROM policy_extract"),
    "first_row_per_key": _first_row("SELECT * FROM policy_extract"),
    "collect_nominees_by_key": _by_key_array("SELECT * FROM policy_extract", "nomineeDetails", "nkeyTail",
                                             _NOMINEE_KEY, ["nomineeName", "relationship", "nomineeAge"]),
    "collect_riders_by_key": _by_key_array("SELECT * FROM policy_extract", "riderDetails", "rkeyTail", _RIDER,
                                           ["riderType", "riderSumAssured", "riderPremium"]),
    "collect_nominees_by_value": _collect_by_value("SELECT * FROM policy_extract", "nomineeDetails", _NOMINEE_VALUE,
                                                   "nomineeName, relationship, nomineeAge, nkeyTail", _NOMINEE_ORDER),
    "collect_riders_by_value": _collect_by_value("SELECT * FROM policy_extract", "riderDetails", _RIDER,
                                                 "rkeyTail, riderType, riderSumAssured, riderPremium", _RIDER_ORDER),
    "group_by_attributes": f"SELECT {', '.join(_ATTRS)}, CAST(count(*) AS BIGINT) AS flat_rows "
                           f"FROM policy_extract GROUP BY ALL",
    "upsert_merge": _merge(BY_KEY_DOCUMENTS),
    "migrate_by_key": _merge(BY_KEY_DOCUMENTS),
    "stream_upsert_target": _merge(BY_KEY_DOCUMENTS),
    "resume_after_failed_load": _merge(_VALID_INCOMING),
    "stage_load": _merge(_least_per_key(_value_to_target(_by_value("SELECT * FROM policy_extract")))),
    "document_upsert_sink": _merge(_least_per_key(_value_to_target(_by_value("SELECT * FROM policy_extract")))),
    "target_snapshot_diff": f"SELECT policyNo, owningLocation, outcome FROM ({_merge(BY_KEY_DOCUMENTS, outcome=True)})",
    "assign_batches": f"SELECT policyNo, owningLocation, batch FROM ({_batches(BY_KEY_DOCUMENTS)})",
    "upsert_metrics": _metrics(BY_KEY_DOCUMENTS),
    "load_audit_table": f"""SELECT 'r1' AS run_id, TIMESTAMP '2026-12-31 00:00:00' AS ts, 'INFO' AS level, batch,
                               inserted, updated, CAST(NULL AS VARCHAR) AS error
                        FROM ({_metrics(BY_KEY_DOCUMENTS)})""",
    "partial_failure_split": f"""
WITH b AS ({_batches(BY_KEY_DOCUMENTS)}),
f AS (SELECT min(batch) AS fb FROM b WHERE owningLocation IS NULL)
SELECT policyNo, owningLocation, batch,
       CASE WHEN f.fb IS NULL OR batch < f.fb THEN 'applied'
            WHEN batch = f.fb AND owningLocation IS NOT NULL THEN 'applied'
            WHEN batch = f.fb THEN 'rejected' ELSE 'not_attempted' END AS status
FROM b, f
""",
    "full_refresh_rerun": f"""
WITH m AS ({_merge(BY_KEY_DOCUMENTS, outcome=True)})
SELECT 1 AS run, CAST(count(*) FILTER (WHERE outcome = 'inserted') AS BIGINT) AS inserted,
       CAST(count(*) FILTER (WHERE outcome = 'updated') AS BIGINT) AS updated, CAST(count(*) AS BIGINT) AS documents
FROM m
UNION ALL
SELECT 2, CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(count(*) AS BIGINT) FROM m
""",
    "reload_by_digest": f"""
WITH m AS (SELECT count(*) FILTER (WHERE outcome != 'kept') AS keys, count(*) FILTER (WHERE outcome = 'inserted') AS inserted,
                  count(*) FILTER (WHERE outcome = 'updated') AS updated FROM ({_merge(BY_KEY_DOCUMENTS, outcome=True)}))
SELECT 1 AS run, keys, keys AS folded, inserted, updated FROM m
UNION ALL
SELECT 2, keys, 0, 0, 0 FROM m
""",
    "empty_load_noop": "SELECT * FROM policy_master",
    "parquet_stage_scan": "SELECT * FROM policy_master",
    "parquet_stage_write": "SELECT * FROM policy_extract",
    "unique_key_check": """
SELECT 'policy_master' AS table_name, policyNo AS policy_no, owningLocation AS owning_location,
       CAST(count(*) AS BIGINT) AS copies
FROM policy_master GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'policy', policy_no, owning_location, CAST(count(*) AS BIGINT) FROM policy GROUP BY ALL HAVING count(*) > 1
""",
    "incremental_refresh_since": _CHANGED_DOCUMENTS,
    "refresh_changed_buckets": _merge(_CHANGED_DOCUMENTS),
    "load_outages": _OUTAGES,
    "migrate_holders": _HOLDERS,
    "masked_document_copy": _MASKED,
    "load_documents_in_parts": _PARTS,
    "versioned_target_load": _VERSIONS,
    "restore_source_tables": _RESTORED,
    "migration_control_totals": _CONTROL_TOTALS,
    "policy_book_summary": _BOOK,
    "parse_load_log": _PARSE_LOG,
    "daily_load_totals": _DAILY_TOTALS,
    "stream_load_log_totals": _DAILY_TOTALS,
    "load_errors_by_class": f"""
SELECT error_class, CAST(count(*) AS BIGINT) AS occurrences, min(ts) AS first_seen, max(ts) AS last_seen,
       CAST(count(DISTINCT CAST(ts AS DATE)) AS BIGINT) AS days
FROM ({_PARSED_UNIQUE}) WHERE kind = 'error' GROUP BY ALL
""",
    "load_runs_from_log": _LOAD_RUNS,
    "child_present_filter": "SELECT * FROM nominee WHERE key_tail IS NOT NULL AND key_tail <> 0",
    "embed_bank_struct": """SELECT policy_no, owning_location, {'bankName': bank_name, 'accountNumber': account_number,
                              'ifscCode': ifsc_code, 'accountHolderName': account_holder_name} AS neftDetails FROM bank""",
    "embed_annuity_struct": """SELECT policy_no, owning_location, {'annuityFrequency': annuity_frequency,
                                 'annuityType': annuity_type, 'annuityAmount': annuity_amount} AS annuityDetails
                               FROM annuity""",
    "project_rename": """SELECT policy_no AS policyNo, owning_location AS owningLocation, key_tail AS rkeyTail,
                                rider_type AS riderType, rider_sum_assured AS riderSumAssured,
                                rider_premium AS riderPremium FROM rider""",
    "date_to_midnight": """SELECT policy_no, owning_location, CAST(issue_date AS TIMESTAMP) AS issue_date,
                                  CAST(maturity_date AS TIMESTAMP) AS maturity_date, updated_at FROM policy""",
    "decimal_to_decimal128": """SELECT policy_no, owning_location, key_tail, rider_sum_assured, rider_premium,
                                       CAST(rider_sum_assured AS VARCHAR) AS rider_sum_assured_text,
                                       CAST(rider_premium AS VARCHAR) AS rider_premium_text FROM rider""",
    "normalize_types": """SELECT * REPLACE (CAST(issueDate AS TIMESTAMP) AS issueDate,
                                           CAST(maturityDate AS TIMESTAMP) AS maturityDate) FROM policy_extract""",
    "preview_limit": """SELECT * FROM policy ORDER BY policy_no NULLS FIRST, owning_location NULLS FIRST,
                          policy_type NULLS FIRST, issue_date NULLS FIRST, maturity_date NULLS FIRST,
                          sum_assured NULLS FIRST, updated_at NULLS FIRST LIMIT 5""",
    "unnest_documents": """
SELECT policyNo, owningLocation, policyType, issueDate, maturityDate, sumAssured,
       n.nomineeName, n.relationship, n.age AS nomineeAge, n.keyTail AS nkeyTail,
       r.riderKeyTail AS rkeyTail, r.riderType, r.riderSumAssured, r.riderPremium,
       annuityDetails.annuityFrequency, annuityDetails.annuityType, annuityDetails.annuityAmount,
       neftDetails.bankName, neftDetails.accountNumber, neftDetails.ifscCode, neftDetails.accountHolderName
FROM policy_master d
LEFT JOIN LATERAL (SELECT unnest(CASE WHEN len(d.nomineeDetails) = 0 THEN [NULL] ELSE d.nomineeDetails END) AS n) nn ON true
LEFT JOIN LATERAL (SELECT unnest(CASE WHEN len(d.riderDetails) = 0 THEN [NULL] ELSE d.riderDetails END) AS r) rr ON true
""",
    "document_size_profile": """SELECT CAST(len(nomineeDetails) AS INTEGER) AS nominees,
                                       CAST(len(riderDetails) AS INTEGER) AS riders,
                                       CAST(count(*) AS BIGINT) AS documents FROM policy_master GROUP BY ALL""",
    "source_key_profile": " UNION ALL ".join(_profile(t, "*") for t in ["policy", *_CHILDREN]),
    "duplicate_source_rows": "SELECT *, CAST(count(*) AS BIGINT) AS copies FROM nominee GROUP BY ALL",
    "conflicting_parent_rows": """
SELECT policy_no, owning_location, CAST(count(*) AS BIGINT) AS versions, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT policy_no, owning_location, policy_type, issue_date, maturity_date, sum_assured, count(*) AS n
      FROM policy GROUP BY ALL)
GROUP BY ALL HAVING count(*) >= 2
""",
    "repeated_child_tails": """
SELECT 'nominee' AS table_name, policy_no, owning_location, key_tail, CAST(count(*) AS BIGINT) AS versions
FROM (SELECT DISTINCT policy_no, owning_location, key_tail, nominee_name, relationship, nominee_age FROM nominee)
GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'rider', policy_no, owning_location, key_tail, CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT policy_no, owning_location, key_tail, rider_type, rider_sum_assured, rider_premium FROM rider)
GROUP BY ALL HAVING count(*) >= 2
""",
    "orphan_children": " UNION ALL ".join(_orphans(t) for t in _CHILDREN),
    "policies_missing_children": " UNION ALL ".join(_missing(t) for t in _CHILDREN),
    "key_hygiene_report": " UNION ALL ".join(_hygiene(t) for t in _CHILDREN),
    "quarantine_invalid_children": " UNION ALL ".join(_quarantine(t) for t in ["nominee", "rider"]),
    "reconcile_source_target": f"""
WITH s AS (SELECT policyNo, owningLocation, sumAssured, true AS _in FROM ({BY_KEY_DOCUMENTS})),
t AS (SELECT policyNo, owningLocation, sumAssured, true AS _in FROM policy_master)
SELECT coalesce(s.owningLocation, t.owningLocation) AS owningLocation,
       CAST(count(s._in) AS BIGINT) AS source_docs, CAST(count(t._in) AS BIGINT) AS target_docs,
       CAST(count(*) FILTER (WHERE s._in AND t._in) AS BIGINT) AS both,
       CAST(count(*) FILTER (WHERE s._in AND t._in IS NULL) AS BIGINT) AS source_only,
       CAST(count(*) FILTER (WHERE s._in IS NULL AND t._in) AS BIGINT) AS target_only,
       CAST(sum(s.sumAssured) AS DECIMAL(25,2)) AS source_sum_assured,
       CAST(sum(t.sumAssured) AS DECIMAL(25,2)) AS target_sum_assured
FROM s FULL OUTER JOIN t ON {_same_key('s', 't')}
GROUP BY 1
""",
    "child_fanout_top_policies": f"""
WITH f AS (SELECT policyNo, owningLocation, count(*) AS flat_rows FROM ({FLAT_FIVE_TABLES}) GROUP BY ALL),
k AS (SELECT f.*,
             (SELECT count(*) FROM nominee n WHERE n.policy_no = f.policyNo AND n.owning_location = f.owningLocation)
               AS nominee_rows,
             (SELECT count(*) FROM rider r WHERE r.policy_no = f.policyNo AND r.owning_location = f.owningLocation)
               AS rider_rows
      FROM f)
SELECT CAST(row_number() OVER (ORDER BY flat_rows DESC, policyNo NULLS FIRST, owningLocation NULLS FIRST) AS INTEGER)
         AS rank, policyNo, owningLocation, CAST(flat_rows AS BIGINT) AS flat_rows,
       CAST(nominee_rows AS BIGINT) AS nominee_rows, CAST(rider_rows AS BIGINT) AS rider_rows
FROM k ORDER BY rank LIMIT 20
""",
    "by_value_by_key_diff": f"""
WITH v AS (SELECT policyNo, owningLocation, count(*) AS value_documents,
                  min(len(nomineeDetails)) AS value_nominees, min(len(riderDetails)) AS value_riders
           FROM ({BY_VALUE_DOCUMENTS}) GROUP BY ALL),
k AS (SELECT policyNo, owningLocation, len(nomineeDetails) AS key_nominees, len(riderDetails) AS key_riders
      FROM ({BY_KEY_DOCUMENTS}))
SELECT k.policyNo, k.owningLocation, CAST(v.value_documents AS BIGINT) AS value_documents,
       CAST(v.value_nominees AS INTEGER) AS value_nominees, CAST(k.key_nominees AS INTEGER) AS key_nominees,
       CAST(v.value_riders AS INTEGER) AS value_riders, CAST(k.key_riders AS INTEGER) AS key_riders
FROM k JOIN v ON {_same_key('k', 'v')}
WHERE v.value_documents <> 1 OR v.value_nominees <> k.key_nominees OR v.value_riders <> k.key_riders
""",
    "update_field_breakdown": " UNION ALL ".join(
        f"""SELECT '{c}' AS field, CAST(count(*) FILTER (WHERE i.{c} IS DISTINCT FROM t.{c}) AS BIGINT) AS changed
            FROM policy_master t JOIN ({BY_KEY_DOCUMENTS}) i ON {_same_key('i', 't')}"""
        for c in _TARGET_COLUMNS[2:]),
    "stale_target_documents": """
SELECT policyNo, owningLocation, policyType, sumAssured, remarks FROM policy_master t
WHERE NOT EXISTS (SELECT 1 FROM policy p WHERE p.policy_no IS NOT DISTINCT FROM t.policyNo
                                        AND p.owning_location IS NOT DISTINCT FROM t.owningLocation)
""",
    "invalid_bank_accounts": r"""
SELECT * FROM (
  SELECT policy_no, owning_location, bank_name, account_number, ifsc_code,
         CASE WHEN account_number IS NULL THEN 'missing_account_number'
              WHEN NOT regexp_full_match(account_number, '[0-9]{9,18}') THEN 'bad_account_number'
              WHEN ifsc_code IS NULL THEN 'missing_ifsc_code'
              WHEN NOT regexp_full_match(ifsc_code, '[A-Z]{4}0[A-Z0-9]{6}') THEN 'bad_ifsc_code' END AS reason
  FROM bank) WHERE reason IS NOT NULL
""",
    "relationship_variants": """
SELECT lower(trim(relationship)) AS normalized, relationship AS variant, CAST(count(*) AS BIGINT) AS rows
FROM nominee WHERE relationship IS NOT NULL GROUP BY ALL
""",
    "heavy_keys_all_tables": " UNION ALL ".join(_heavy(t) for t in _CHILDREN),
}
