"""Column expressions for the job's validation and typing rules.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header an edge-list file must carry: the three declared columns joined by tabs.
EDGE_HEADER = "Gene_A\tGene_B\tWeight"

# Byte-order mark that may precede the header of a file.
BYTE_ORDER_MARK = "\ufeff"

# A readable number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent; or NaN / Infinity, optionally signed, any case.
# \z is the very end; $ would let a last line break through.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NAN_PATTERN = r"^[+-]?[nN][aA][nN]\z"
INFINITY_PATTERN = r"^[+-]?[iI][nN][fF][iI][nN][iI][tT][yY]\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def header_is_valid(header) -> Column:
    """True when a header line, minus one leading byte-order mark and ignoring
    case, equals the declared edge header; null when the header is null."""
    h = _col(header)
    stripped = F.when(h.startswith(BYTE_ORDER_MARK), h.substr(F.lit(2), F.length(h))).otherwise(h)
    return F.lower(stripped) == F.lit(EDGE_HEADER.lower())


def header_status(header, present) -> Column:
    """Classify a selected file: missing, no_header, ok or bad_header."""
    h = _col(header)
    return (
        F.when(~_col(present), F.lit("missing"))
        .when(h.isNull(), F.lit("no_header"))
        .when(header_is_valid(h), F.lit("ok"))
        .otherwise(F.lit("bad_header"))
    )


def trimmed(text) -> Column:
    """The cell text with surrounding blanks removed."""
    return F.trim(_col(text))


def is_number_text(text) -> Column:
    """True when trimmed text is a readable number (decimal, exponent form,
    NaN or Infinity in any case); null for null text."""
    t = trimmed(text)
    return t.rlike(DECIMAL_PATTERN) | t.rlike(NAN_PATTERN) | t.rlike(INFINITY_PATTERN)


def weight_value(text) -> Column:
    """The weight cell read as a double: null when the cell is null, empty or
    unreadable; NaN and signed Infinity are recognised in any case."""
    t = trimmed(text)
    negative = t.startswith("-")
    # Almost every cell is a plain number, so that comes first.
    return (
        F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
        .when(t.rlike(NAN_PATTERN), F.lit(float("nan")))
        .when(t.rlike(INFINITY_PATTERN), F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    )


def weight_is_unreadable(text) -> Column:
    """True when the trimmed weight text is non-empty and not a number."""
    t = trimmed(text)
    return (t != F.lit("")) & ~is_number_text(text)


def line_problem(gene_a, gene_b, weight) -> Column:
    """Reason a line of a valid file cannot be used, or null for a good line."""
    a, b, w = _col(gene_a), _col(gene_b), _col(weight)
    return (
        F.when(a.isNull() | b.isNull() | w.isNull(), F.lit("missing_cell"))
        .when(weight_is_unreadable(w), F.lit("bad_weight"))
    )


def weight_format(text) -> Column:
    """How a weight cell is written: missing, empty, nan, infinity, unreadable,
    padded, exponent or decimal (first match wins)."""
    w = _col(text)
    t = trimmed(w)
    return (
        F.when(w.isNull(), F.lit("missing"))
        .when(t == F.lit(""), F.lit("empty"))
        .when(t.rlike(NAN_PATTERN), F.lit("nan"))
        .when(t.rlike(INFINITY_PATTERN), F.lit("infinity"))
        .when(~t.rlike(DECIMAL_PATTERN), F.lit("unreadable"))
        .when(t != w, F.lit("padded"))
        .when(t.contains("e") | t.contains("E"), F.lit("exponent"))
        .otherwise(F.lit("decimal"))
    )


def strip_suffix(path, suffix: str) -> Column:
    """The path with a final suffix removed, character for character; null when
    the path does not end in the suffix. An empty suffix keeps the path."""
    p = _col(path)
    if not suffix:
        return p
    return F.when(p.endswith(suffix), p.substr(F.lit(1), F.length(p) - F.lit(len(suffix))))


def is_finite(x) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    v = _col(x)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def pair_low(a, b) -> Column:
    """The smaller of two ids in binary order."""
    return F.least(_col(a), _col(b))


def pair_high(a, b) -> Column:
    """The larger of two ids in binary order."""
    return F.greatest(_col(a), _col(b))
