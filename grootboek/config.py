"""Labels, bank codes and thresholds used across the engine.

The bookkeeping labels are Dutch because the bank exports and household
ledgers this engine serves are Dutch. They are plain module constants so a
caller can pass other values to the operators that take them.
"""

from __future__ import annotations

# Group holding income; every other group (and a missing group) is spending.
INCOME_GROUP = "Inkomsten"
# Label for everything that is not income.
EXPENSE_LABEL = "Uitgaven"
# Category given to rows nothing could categorise.
UNCATEGORISED = "Niet-gecategoriseerd"

# Direction of a payment: money in / money out.
CREDIT = "credit"
DEBIT = "debet"

# Transaction sources; Contant is hand-entered cash.
SOURCE_RABOBANK = "Rabobank"
SOURCE_ASN = "ASN Bank"
SOURCE_CASH = "Contant"

# Own-account transfer codes that are stored but not counted in reports.
RABOBANK_TRANSFER_CODE = "tb"
ASN_TRANSFER_CODE = "NGM"

# Transaction type stored when a hand-entered row leaves it blank.
BLANK_TYPE = "-"

# End year standing for an open category period.
OPEN_END_YEAR = 9999

# Party matching: keep the best history rows up to this many, scoring at least the cutoff.
MATCH_TOP_ROWS = 3
MATCH_CUTOFF = 0.6

# Recurring payments: the previous month's first evidence row may be this many days early.
RECURRENCE_DAYS_EARLY = 4

# Rows per ledger page in the transaction grid.
PAGE_SIZE = 15

# Label of the total row in budget tables and pivots.
TOTAL_LABEL = "Total"

# Statement text markers: end of the page header, the balance legend, the code legend.
STATEMENT_HEADER_END = "Bedrag bij (credit)\n"
STATEMENT_BALANCE_LEGEND = "\nCR = tegoed\nD   = tekort\n"
STATEMENT_CODE_LEGEND = "\nac = acceptgiro"
# Labels on a statement's first page, each followed by a line holding its amount.
STATEMENT_OPENING = "Beginsaldo"
STATEMENT_CLOSING = "Eindsaldo"
STATEMENT_TOTAL_DEBITED = "Totaal afgeschreven"
STATEMENT_TOTAL_CREDITED = "Totaal bijgeschreven"
# Statement type codes: account-transfer layout, card layout, and those that are credits.
STATEMENT_ACCOUNT_CODES = ("ei", "id", "cb", "sb", "bg", "tb")
STATEMENT_CARD_CODES = ("bc", "db", "cc", "ba")
STATEMENT_CREDIT_CODES = ("cb", "sb", "tb", "ba")
