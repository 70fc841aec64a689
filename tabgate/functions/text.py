"""String cleaning expressions.

Python's ``str.strip`` removes every Unicode white-space character, while
Spark's ``trim`` removes only the space. The pattern below lists the
characters Python treats as white space, written with ``\\x{..}`` escapes
that both Java regular expressions and RE2 (DuckDB) accept, so the Spark
job and its SQL oracle strip exactly the same characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabgate.config import NA_TOKENS

# Characters that Python's str.isspace() accepts: tab to carriage return,
# the file/group/record/unit separators, space, next line, no-break space,
# Ogham space mark, the en quad to hair space block, line and paragraph
# separators, narrow no-break space, medium mathematical space and the
# ideographic space.
WHITESPACE_CLASS = (
    r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
OUTER_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, OUTER_WHITESPACE, "")


def strip_ws_sql(expr: str) -> str:
    """The same stripping as SQL text, for DuckDB oracles."""
    return f"regexp_replace({expr}, '{OUTER_WHITESPACE}', '', 'g')"


def clean_string(col: Column | str, na_tokens=NA_TOKENS) -> Column:
    """A raw field equal to an NA token becomes null, else it is stripped."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(*na_tokens), F.lit(None).cast("string")).otherwise(strip_ws(c))


def clean_string_sql(expr: str, na_tokens=NA_TOKENS) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in na_tokens)
    return f"CASE WHEN {expr} IN ({tokens}) THEN NULL ELSE {strip_ws_sql(expr)} END"


def normalize_label(col: Column | str) -> Column:
    """Strip white space, then delete every period (a literal, not a regex)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(strip_ws(c.cast("string")), F.lit("."), F.lit(""))


def normalize_label_sql(expr: str) -> str:
    return f"replace({strip_ws_sql(f'CAST({expr} AS VARCHAR)')}, '.', '')"


def quote(name: str) -> str:
    """Backtick-quote a column name (names may hold dots or hyphens)."""
    return "`" + name.replace("`", "``") + "`"
