"""SQL fragments shared by the DuckDB statements that restate the reports.

They express the same validation rules as ``ledgerscope.functions.parsing``:
integer text is optional white space, an optional sign and 1-38 digits.
"""

INT_RE = r"'^\s*([+-]?[0-9]{1,38})\s*$'"


def int_digits(col: str) -> str:
    return f"NULLIF(regexp_extract({col}, {INT_RE}, 1), '')"


def dec(col: str) -> str:
    """Exact integer value of text, or NULL."""
    return f"TRY_CAST({int_digits(col)} AS DECIMAL(38,0))"


def big(col: str) -> str:
    """64-bit integer value of text, or NULL."""
    return f"TRY_CAST({int_digits(col)} AS BIGINT)"


def day_of(epoch: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({epoch} / 86400) AS INTEGER))"


def month_of(epoch: str) -> str:
    return f"CAST(date_trunc('month', {day_of(epoch)}) AS DATE)"


def ts_of(epoch: str) -> str:
    return f"(TIMESTAMP '1970-01-01 00:00:00' + to_seconds({epoch}))"


#: Typed transactions: parsed integers (NULL when invalid), epoch and month.
TYPED_TX = f"""
SELECT *, {ts_of('epoch')} AS block_time, {month_of('epoch')} AS month FROM (
  SELECT hash, nonce, block_hash, block_number, transaction_index, from_address, to_address,
         {dec('value')} AS v, {dec('gas')} AS g, {big('gas')} AS g64, {dec('gas_price')} AS gp,
         {big('block_timestamp')} AS epoch
  FROM transactions)
"""

#: Scam rows with a parsed id.
VALID_SCAMS = f"SELECT *, {big('id')} AS scam_id FROM scams WHERE {big('id')} IS NOT NULL"


def valid_tx(*fields: str) -> str:
    """Typed transactions whose named parsed fields (v, g, gp, epoch) are present."""
    cond = " AND ".join(f"{f} IS NOT NULL" for f in fields) or "TRUE"
    return f"(SELECT * FROM ({TYPED_TX}) WHERE {cond})"
