"""Text rendering of values as the audit records and messages spell them.

The audit hash covers a record written the way Python prints a dict, so these helpers render
strings as Python string literals, integers in plain decimal and nulls as ``None``, all with
Spark built-ins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainrisk.functions.units import col


def hash_key(c: str | Column) -> Column:
    """A hash as tables written by different services share it: without surrounding white space, lower-cased."""
    return F.lower(F.trim(col(c), F.lit(" \t\n\v\f\r")))


def packed_hash(c: str | Column) -> Column:
    """A valid transaction hash in about half the bytes: those of its digits if they are lower-case, else of its text."""
    c = col(c)
    return F.when(c.rlike(r"^0x[0-9a-f]{64}\z"), F.unhex(F.substring(c, 3, 64))).otherwise(c.cast("binary"))


def unpacked_hash(c: str | Column) -> Column:
    """The hash that ``packed_hash`` was given."""
    c = col(c)
    return F.when(F.length(c) == 32, F.concat(F.lit("0x"), F.lower(F.hex(c)))).otherwise(c.cast("string"))


def short_key(c: str | Column) -> Column:
    """20 characters that stand for a longer text where texts are only compared: 120 bits of its SHA-256 digest."""
    return F.base64(F.substring(F.unhex(F.sha2(col(c), 256)), 1, 15))


# Control, format, private and unassigned characters, and separators other than the blank.
UNPRINTABLE = r"[\p{C}\p{Z}&&[^ ]]"


def _code(character: Column) -> Column:
    """The hexadecimal escape of one character, as short as its code allows."""
    code = F.ascii(character)
    digits = F.lower(F.hex(code))
    return (
        F.when(code < 256, F.concat(F.lit("\\x"), F.lpad(digits, 2, "0")))
        .when(code < 65536, F.concat(F.lit("\\u"), F.lpad(digits, 4, "0")))
        .otherwise(F.concat(F.lit("\\U"), F.lpad(digits, 8, "0")))
    )


def python_str_literal(c: str | Column) -> Column:
    """A string as Python's ``repr`` writes it.

    Single quotes, unless the text holds a single quote and no double quote. Backslashes and the
    chosen quote are escaped, and so are newline, carriage return, tab and all other characters that
    cannot be printed.
    """
    c = col(c)
    esc = F.regexp_replace(c, r"\\", r"\\\\")
    esc = F.regexp_replace(esc, "\n", r"\\n")
    esc = F.regexp_replace(esc, "\r", r"\\r")
    esc = F.regexp_replace(esc, "\t", r"\\t")
    codes = F.array_join(F.transform(F.split(esc, ""), lambda x: F.when(x.rlike(UNPRINTABLE), _code(x)).otherwise(x)), "")
    esc = F.when(esc.rlike(UNPRINTABLE), codes).otherwise(esc)
    has_single = F.instr(c, "'") > 0
    has_double = F.instr(c, '"') > 0
    use_double = has_single & ~has_double
    return F.when(use_double, F.concat(F.lit('"'), esc, F.lit('"'))).otherwise(
        F.concat(F.lit("'"), F.regexp_replace(esc, "'", r"\\'"), F.lit("'"))
    )


def python_value_literal(c: str | Column, kind: str) -> Column:
    """Render a value as in a Python dict repr: strings quoted, integers plain, null as None."""
    c = col(c)
    text = python_str_literal(c) if kind == "string" else c.cast("string")
    return F.coalesce(text, F.lit("None"))


def plain_value(c: str | Column) -> Column:
    """A value as stored, integers in plain decimal, null as ``None``."""
    return F.coalesce(col(c).cast("string"), F.lit("None"))


def with_shortest_digits(df: DataFrame, c: str, p: str) -> DataFrame:
    """Adds ``<p>neg``, ``<p>digits``, ``<p>e`` and ``<p>a``: the shortest decimal of double ``c``.

    The value is ``digits[0].digits[1:] x 10^e``; ``digits`` has no leading or trailing zeros and
    is empty for zero; ``a`` is the absolute JVM text (``Infinity``, ``NaN``). Each step is its
    own projection, so intermediate strings are computed once per row instead of being inlined
    into every later use.
    """
    def q(name: str) -> Column:
        return F.col(p + name)

    df = df.withColumn(p + "s", F.col(c).cast("string"))
    df = df.withColumn(p + "neg", q("s").startswith("-")).withColumn(p + "a", F.regexp_replace(q("s"), "^-", ""))
    has_e = F.instr(q("a"), "E") > 0
    df = df.withColumn(p + "mant", F.when(has_e, F.substring_index(q("a"), "E", 1)).otherwise(q("a"))) \
        .withColumn(p + "expj", F.when(has_e, F.substring_index(q("a"), "E", -1).cast("int")).otherwise(F.lit(0)))
    df = df.withColumn(p + "ip", F.substring_index(q("mant"), ".", 1)).withColumn(
        p + "fp", F.when(F.instr(q("mant"), ".") > 0, F.substring_index(q("mant"), ".", -1)).otherwise(F.lit("")))
    df = df.withColumn(p + "fpl", F.regexp_replace(q("fp"), "^0+", ""))
    ip_zero = q("ip") == F.lit("0")
    df = df.withColumn(p + "e", F.when(ip_zero, -(F.length(q("fp")) - F.length(q("fpl")) + 1))
                       .otherwise(q("expj") + F.length(q("ip")) - 1)) \
        .withColumn(p + "raw", F.when(ip_zero, q("fpl")).otherwise(F.concat(q("ip"), q("fp"))))
    df = df.withColumn(p + "digits", F.regexp_replace(q("raw"), "0+$", ""))
    return df.drop(*[p + n for n in ("s", "mant", "expj", "ip", "fp", "fpl", "raw")])


def _drop_digits(df: DataFrame, p: str) -> DataFrame:
    return df.drop(*[p + n for n in ("neg", "digits", "e", "a")])


def with_python_float_repr(df: DataFrame, c: str, out: str) -> DataFrame:
    """Adds ``out``: the shortest decimal that reads back as double ``c``, in Python's ``repr`` style.

    Spark prints doubles the way the JVM does (``1.0E-18``); this rewrites the same shortest
    digits into Python's layout (``1e-18``, ``-2.5``, ``1e+16``, ``-inf``). The JVM writes at
    least two digits, so near the smallest subnormals (``4.9E-324``) the digits can differ.
    """
    p = f"_{out}_"
    df = with_shortest_digits(df, c, p)
    digits, e, a, neg = F.col(p + "digits"), F.col(p + "e"), F.col(p + "a"), F.col(p + "neg")
    n = F.length(digits)
    rest = F.substring(digits, F.lit(2), F.lit(400))
    sci_mant = F.when(n > 1, F.concat(F.substring(digits, 1, 1), F.lit("."), rest)).otherwise(digits)
    sci = F.concat(sci_mant, F.lit("e"), F.when(e < 0, F.lit("-")).otherwise(F.lit("+")),
                   F.when(F.abs(e) < 10, F.concat(F.lit("0"), F.abs(e).cast("string")))
                   .otherwise(F.abs(e).cast("string")))
    fixed_pos = F.when(n <= e + 1, F.concat(F.rpad(digits, e + 1, "0"), F.lit(".0"))).otherwise(
        F.concat(F.substring(digits, F.lit(1), e + 1), F.lit("."), F.substring(digits, e + 2, F.lit(400))))
    fixed_neg = F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), digits)
    body = (F.when(a == "Infinity", F.lit("inf")).when(a == "NaN", F.lit("nan")).when(digits == "", F.lit("0.0"))
            .when((e < -4) | (e >= 16), sci).when(e >= 0, fixed_pos).otherwise(fixed_neg))
    text = F.when(F.col(c).isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), body))
    return _drop_digits(df.withColumn(out, text), p)


def with_scaled_integer_text(df: DataFrame, c: str, power: int, out: str) -> DataFrame:
    """Adds ``out``: integer text of ``shortest_decimal(c) * 10^power``, truncated toward zero.

    Works on the decimal digits, so 0.1 ETH gives exactly 100000000000000000 wei instead of
    the binary double's 100000000000000005.55. Null for null, NaN and infinities.
    """
    p = f"_{out}_"
    df = with_shortest_digits(df, c, p)
    digits, e, a, neg = F.col(p + "digits"), F.col(p + "e"), F.col(p + "a"), F.col(p + "neg")
    df = df.withColumn(p + "shift", e - F.length(digits) + 1 + power)
    shift = F.col(p + "shift")
    whole = F.when(shift >= 0, F.concat(digits, F.repeat(F.lit("0"), F.greatest(shift, F.lit(0))))).otherwise(
        F.substring(digits, F.lit(1), F.greatest(F.length(digits) + shift, F.lit(0))))
    df = df.withColumn(p + "whole", F.when(digits == "", F.lit("0")).otherwise(whole))
    w = F.col(p + "whole")
    w = F.when(w == "", F.lit("0")).otherwise(w)
    signed = F.concat(F.when(neg & (w != "0"), F.lit("-")).otherwise(F.lit("")), w)
    bad = F.col(c).isNull() | F.isnan(F.col(c)) | (a == "Infinity")
    df = df.withColumn(out, F.when(bad, F.lit(None).cast("string")).otherwise(signed))
    return _drop_digits(df.drop(p + "shift", p + "whole"), p)


def mask_text(c: str | Column, keep: int = 4) -> Column:
    """Keep the first and last ``keep`` characters and star the rest; short values are all stars.

    A value longer than ``2 * keep`` characters keeps its ends; otherwise every character becomes
    ``*``. Nulls stay null. Lengths count code points.
    """
    c = col(c)
    n = F.char_length(c)
    long_mask = F.concat(F.left(c, F.lit(keep)), F.repeat(F.lit("*"), n - 2 * keep), F.right(c, F.lit(keep)))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(n > 2 * keep, long_mask).otherwise(
        F.repeat(F.lit("*"), n)
    )
