"""Column expressions for the bank's coded fields and the rule tables on them.

All of these are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction direction codes: credit, debit, cash debit.
CREDIT = "PRIJEM"
DEBIT = "VYDAJ"
CASH_DEBIT = "VYBER"
KNOWN_TYPES = (CREDIT, DEBIT, CASH_DEBIT)
OUTFLOW_TYPES = (DEBIT, CASH_DEBIT)

# Spending categories, tested in this order; the first match wins and a NULL
# code matches nothing. Each entry: (code column, codes, category).
TRANSACTION_GROUP_RULES = (
    ("k_symbol", ("DUCHOD", "UROK"), "Income"),
    ("operation", ("VYBER KARTOU", "VYBER"), "Withdrawal"),
    ("k_symbol", ("UVER",), "Loan Payment"),
    ("k_symbol", ("SIPO", "POJISTNE"), "Household & Bills"),
    ("operation", ("PREVOD Z UCTU", "PREVOD NA UCET"), "Bank Transfer"),
    ("k_symbol", ("SLUZBY", "SANKC. UROK"), "Other Expenses"),
)
UNKNOWN_GROUP = "Unknown"

# Loan status to payment risk level: A finished and paid, B finished unpaid,
# C running and current, D running in arrears. Anything else has no level.
PAYMENT_LEVELS = (
    (("A", "C"), "Low Risk"),
    (("B",), "Medium Risk"),
    (("D",), "High Risk"),
)

# Loan risk matrix: (loan tile, balance tile) -> label for payment level
# (High, Medium, Low). Rows without a payment level are Low Risk.
RISK_MATRIX = {
    (3, 1): ("Very High Risk", "High Risk", "High Risk"),
    (3, 2): ("High Risk", "Medium Risk", "Medium Risk"),
    (3, 3): ("Medium Risk", "Low Risk", "Low Risk"),
    (2, 1): ("High Risk", "Medium Risk", "Medium Risk"),
    (2, 2): ("Medium Risk", "Low Risk", "Low Risk"),
    (2, 3): ("Medium Risk", "Low Risk", "Low Risk"),
    (1, 1): ("Medium Risk", "Low Risk", "Low Risk"),
    (1, 2): ("Low Risk", "Low Risk", "Low Risk"),
    (1, 3): ("Low Risk", "Low Risk", "Low Risk"),
}
RISK_LEVEL_ORDER = ("High Risk", "Medium Risk", "Low Risk")
DEFAULT_RISK = "Low Risk"

# Risk labels from least to most severe.
RISK_SEVERITY = ("Low Risk", "Medium Risk", "High Risk", "Very High Risk")


def clean_code(c: Column | str) -> Column:
    """Trim blanks and upper-case a code; an empty result becomes NULL."""
    c = F.col(c) if isinstance(c, str) else c
    cleaned = F.upper(F.trim(c))
    return F.when(cleaned == "", F.lit(None).cast("string")).otherwise(cleaned)


def transaction_group(k_symbol: Column | str = "k_symbol",
                      operation: Column | str = "operation") -> Column:
    """Spending category of a posting from its cleaned purpose and operation codes."""
    cols = {
        "k_symbol": F.col(k_symbol) if isinstance(k_symbol, str) else k_symbol,
        "operation": F.col(operation) if isinstance(operation, str) else operation,
    }
    expr = None
    for column, codes, group in TRANSACTION_GROUP_RULES:
        test = cols[column].isin(*codes)
        expr = F.when(test, group) if expr is None else expr.when(test, group)
    return expr.otherwise(UNKNOWN_GROUP)


def payment_risk_level(status: Column | str = "status") -> Column:
    """Payment risk level of a loan from its status (trimmed, upper-cased)."""
    s = F.upper(F.trim(F.col(status) if isinstance(status, str) else status))
    expr = None
    for codes, level in PAYMENT_LEVELS:
        expr = F.when(s.isin(*codes), level) if expr is None else expr.when(s.isin(*codes), level)
    return expr


def risk_label(loan_tile: Column | str, balance_tile: Column | str,
               level: Column | str) -> Column:
    """Label of one row under the loan risk matrix."""
    lt = F.col(loan_tile) if isinstance(loan_tile, str) else loan_tile
    bt = F.col(balance_tile) if isinstance(balance_tile, str) else balance_tile
    lv = F.col(level) if isinstance(level, str) else level
    expr = None
    for (lw, bw), labels in RISK_MATRIX.items():
        for lvl, label in zip(RISK_LEVEL_ORDER, labels):
            test = (lt == lw) & (bt == bw) & (lv == lvl)
            expr = F.when(test, label) if expr is None else expr.when(test, label)
    return expr.otherwise(DEFAULT_RISK)


def severity_rank(label: Column | str) -> Column:
    """Ordinal of a risk label by severity (0 = Low Risk); for max-reductions."""
    lab = F.col(label) if isinstance(label, str) else label
    expr = None
    for rank, name in enumerate(RISK_SEVERITY):
        expr = F.when(lab == name, rank) if expr is None else expr.when(lab == name, rank)
    return expr


def severity_label(rank: Column | str) -> Column:
    """Inverse of :func:`severity_rank`."""
    r = F.col(rank) if isinstance(rank, str) else rank
    expr = None
    for i, name in enumerate(RISK_SEVERITY):
        expr = F.when(r == i, name) if expr is None else expr.when(r == i, name)
    return expr


def any_of(*conditions: Column) -> Column:
    """Logical OR of several conditions."""
    return reduce(lambda a, b: a | b, conditions)


def signed_amount(type_col: Column | str = "type", amount: Column | str = "amount") -> Column:
    """Amount with its direction: + for credits, - for debits, 0 for other types."""
    t = F.col(type_col) if isinstance(type_col, str) else type_col
    a = F.col(amount) if isinstance(amount, str) else amount
    return (F.when(t == CREDIT, a)
            .when(t.isin(*OUTFLOW_TYPES), -a)
            .otherwise(F.lit(0).cast("decimal(18,2)")))
