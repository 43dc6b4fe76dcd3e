"""Tokenise texts into typed tokens and build join keys for sliding windows of them.

A token is a long: the hash of its case-folded text in the high bits, and its type and flags in the
low four. A window's template replaces all numbers with one placeholder and all units with another.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, regexp_extract_all

from tremorbook.functions.rows import literal
from tremorbook.llm.documents import text

# Low bits: the token kind (word, number or unit), a possible-name flag and an end-of-sentence flag.
_NUMBER = 1
_UNIT = 2
_KIND = 3
_NAME = 4
_STOP = 8

# Scripts without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPTS = r"฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿" r"\x{20000}-\x{3FFFF}"
_SENTENCE_TERMINATORS = '.!?:;)"“”\n\r。！？：；'
# Matches a word, a number with its separators, a unit symbol, or one letter of an unspaced script.
_TOKEN_PATTERN = (
    rf"(?:[a-zA-Z[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]]]++|\p{{N}}++(?:[.,:/]\p{{N}}++)*+"
    rf"|[\p{{Sc}}%°\p{{L}}]\p{{M}}*+)(?: ?[{_SENTENCE_TERMINATORS}])?"
)

# English number words, and common units of length, mass, volume, time and money.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
UNITS = """
    mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometre
    kilometres inch inches ft foot feet yard yards mile miles mph
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen percent degree degrees
""".split()


def token_value(token: str) -> str:
    return f"({token} & {~(_NAME | _STOP)})"


def token_kind(token: str) -> str:
    """Return a SQL expression for the token's kind: 0 for a word, else ``_NUMBER`` or ``_UNIT``."""
    return f"({token} & {_KIND})"


def is_name(token: str) -> str:
    return f"(({token} & {_NAME}) != 0)"


def is_placeholder(token: str) -> str:
    return f"(({token} & {_KIND | _NAME}) != 0)"


def ends_sentence(token: str) -> str:
    return f"(({token} & {_STOP}) != 0)"


def _is_one_of(words: Sequence[str]) -> str:
    hashes = (f"shiftleft(xxhash64({literal(word.upper())}), 4)" for word in words)
    return f"{token_value('value')} IN ({', '.join(hashes)})"


def tokenise(df: DataFrame) -> DataFrame:
    """Split ``text`` into ``words`` (as written) and add their encoded ``tokens``."""
    kind = rf"""CASE
        WHEN {_is_one_of(NUMBER_WORDS)} THEN {_NUMBER}
        WHEN {_is_one_of(UNITS)} THEN {_UNIT}
        WHEN word >= 'A' AND word < '{{' THEN 0
        WHEN word RLIKE r'^\p{{N}}' THEN {_NUMBER}
        WHEN word RLIKE r'^[\p{{Sc}}%°]' THEN {_UNIT}
        ELSE 0 END"""
    has_terminator = (
        f"right(word, 1) IN ({', '.join(map(literal, _SENTENCE_TERMINATORS))})"
    )
    # Uppercasing is the safer case folding: an all-caps copy of "Straße" is "STRASSE".
    trimmed_hash = f"xxhash64(upper(trim(TRAILING {literal(' ' + _SENTENCE_TERMINATORS)} FROM word)))"
    value = f"IF({has_terminator}, shiftleft({trimmed_hash}, 4) + {_STOP}, shiftleft(xxhash64(upper(word)), 4))"
    return (
        df.withColumn("words", regexp_extract_all(text(), lit(_TOKEN_PATTERN), 0))
        .withColumn("tokens", expr(f"transform(words, word -> {value})"))
        .withColumn(
            "tokens", expr(f"zip_with(words, tokens, (word, value) -> value + {kind})")
        )
    )


def mark_proper_names(df: DataFrame) -> DataFrame:
    """Flag capitalised words in ``tokens`` as names, unless they outnumber the other words."""
    is_capitalised = rf"{token_kind('token')} = 0 AND word RLIKE r'^\p{{Lu}}\p{{Ll}}'"
    marked = f"zip_with(words, tokens, (word, token) -> token + IF({is_capitalised}, {_NAME}, 0))"
    name_count = f"size(filter(marked, token -> {is_name('token')}))"
    plain_word_count = f"size(filter(marked, token -> NOT {is_placeholder('token')}))"
    return (
        df.withColumn("marked", expr(marked))
        .withColumn(
            "tokens", expr(f"IF({name_count} <= {plain_word_count}, marked, tokens)")
        )
        .drop("marked")
    )


def explode_windows(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode ``tokens`` into one row per window, with ``width``, ``start`` and ``template`` hash.

    This runs for every token in the corpus. Keep the expressions small, or the JVM will not
    JIT-compile the generated code.
    """
    token_code = (
        f"IF({token_kind('token')} = 0, {token_value('token')}, {token_kind('token')})"
    )
    with_codes = df.withColumn(
        "codes", expr(f"transform(tokens, token -> {token_code})")
    )
    with_widths = with_codes.withColumn(
        "width", explode(lit(list(widths)).cast("array<int>"))
    )
    starts = "IF(size(codes) >= width, sequence(0, size(codes) - width), array())"
    codes = (
        f"IF({n} < width, codes[start + {n}], NULL)"
        for n in range(max(widths, default=1))
    )
    return with_widths.selectExpr("*", f"explode({starts}) AS start").selectExpr(
        "*", f"xxhash64({', '.join(codes)}) AS template"
    )


def with_join_keys(windows: DataFrame, tokens: str) -> DataFrame:
    """Add the ``verbatim`` hash of each window's ``tokens``, and its join ``key``.

    The key is the template hash, or the verbatim hash if the window ``is_dense`` (mostly numbers
    and units), because a template of mostly placeholders would match unrelated text.
    """
    is_dense = (
        f"2 * size(filter({tokens}, token -> {token_kind('token')} != 0)) > width"
    )
    verbatim_hash = f"xxhash64(transform({tokens}, token -> {token_value('token')}))"
    annotated = windows.selectExpr(
        "*", f"{is_dense} AS is_dense", f"{verbatim_hash} AS verbatim"
    )
    return annotated.withColumn("key", expr("IF(is_dense, verbatim, template)"))
