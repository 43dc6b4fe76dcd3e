"""Licence detection by digest lookup on canonicalised text.

Canonicalisation follows the SPDX matching guidelines: it ignores case, whitespace, punctuation,
list markers, titles, copyright lines, the copyright holder's name and spelling variants. Any other
edit changes the digest, so a licence with an added clause does not match the original.
"""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    expr,
    inline_outer,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
)

from tremorbook.functions.rows import literal
from tremorbook.llm.documents import ROW_KEY, row_key, text, join_findings
from tremorbook.llm.licence_digests import LONG_LICENCE_DIGESTS
from tremorbook.llm.licence_texts import (
    PASSAGE_DELIMITERS,
    ALL_RIGHTS_RESERVED,
    iter_licence_texts,
)
from tremorbook.sources.workspace import materialise

# Matches a leading copyright notice (up to any "all rights reserved") or list marker on a line.
_LINE_START = (
    r"(?m)^[^\p{L}\p{N}\n©(]*+(?:"
    r"(?:(?:portions )?copyright\W{0,3}?(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\) *+\d{4})"
    r".*?(?=all rights reserved|$)"
    r"|\(?(?:\d\d?|[a-z]|[ivx]{2,4})[.)][ \t])"
)

# Spelling variants, with spaces removed, mapped to their canonical form.
SPELLING_VARIANTS = {
    "licence": "license",
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "authorise": "authorize",
    "behaviour": "behavior",
    "centre": "center",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "judgement": "judgment",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organisation": "organization",
    "programme": "program",
    "recognise": "recognize",
    "whilst": "while",
    "copyrightowner": "copyrightholder",
    "noderivs": "noderivatives",
    "https": "http",
}

# Patterns for copyright holder names and alternative wordings, mapped to their replacements.
# They only occur in texts that mention warranties.
HOLDER_PATTERNS = {
    "neither.{1,160}?maybeusedtoendorse|thenames?.{1,160}?maynotbeusedtoendorse": "noendorsing",
    "softwareisprovidedby.{1,120}?asis(?=andany)": "softwareisprovidedasis",
    "asisand.{1,80}?disclaims?allwarranties": "asiswithoutwarranties",
    "innoeventshall.{1,120}?beliable": "innoeventliable",
    "expressedorimplied": "expressorimplied",
    "modifyandordistribute": "modifyanddistribute",
    "noticeincludingthenextparagraph": "notice",
    "^(?:the|new|modified|revised|simplified|mit|expat|isc|bsd|[0-4]|clause|license){1,8}"
    "(?:allrightsreserved)?(?=permission|redistribution)": "",
}

# Matches the phrases that precede the licence name in a notice.
_NOTICE_PREFIX = (
    "^(?:spdxlicenseidentifier|"
    "(?:(?:this|the)?(?:work|software|code|file|project|document|text|content)is)?"
    "(?:licensed|released|distributed|published|available)under(?:thetermsof)?(?:the)?)"
)

# Categories and their licence identifier patterns, ordered from most to least restrictive.
_CATEGORIES = {
    "reserved": f"^{ALL_RIGHTS_RESERVED}$",
    "non-commercial": "-NC-",
    "no-derivatives": "-ND-",
    "copyleft": "^(A?GPL|GFDL)|-SA-",
    "weak-copyleft": "^(LGPL|MPL|EPL|Artistic)",
    "permissive": "^(MIT|ISC|0?BSD|Apache|Zlib|PSF|CC-BY)",
    "public-domain": "^(CC0|Unlicense)",
}


def _strip_non_alphanumeric() -> Column:
    """Reduce ``text`` to lowercase letters and digits, preserving line breaks."""
    lowercased = regexp_replace(lower(text()), r"\r\n?", "\n")
    cleaned = replace(regexp_replace(lowercased, _LINE_START, ""), lit("&"), lit("and"))
    return regexp_replace(cleaned, r"[^\p{L}\p{N}\n]++", "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` only once, however often ``body`` references it."""
    return transform(array(value), body)[0]


def _normalise_spelling(stripped: Column) -> Column:
    normalised = replace(stripped, lit("\n"))
    for variant, spelling in SPELLING_VARIANTS.items():
        normalised = replace(normalised, lit(variant), lit(spelling))
    return normalised


def _strip_copyright_holder(spelled: Column) -> Column:
    without_holder = spelled
    for pattern, replacement in HOLDER_PATTERNS.items():
        without_holder = regexp_replace(without_holder, pattern, replacement)
    return when(spelled.contains("warrant"), without_holder).otherwise(spelled)


def _canonicalise(stripped: Column) -> Column:
    without_holder = _let(_normalise_spelling(stripped), _strip_copyright_holder)
    # Drop "all rights reserved" as part of the copyright line, unless nothing follows it.
    terms = regexp_replace(without_holder, "^(.{0,40}?)allrightsreserved(?=.)", "$1")
    return regexp_replace(terms, _NOTICE_PREFIX, "licensedunder")


def _extract_passages(spelled: Column) -> Column:
    """Extract each passage from a licence's start delimiter to the next matching end delimiter."""

    def extract_between(start: str, end: str) -> Column:
        def to_passage(segment: Column) -> Column:
            return concat(lit(start), substring_index(segment, end, 1), lit(end))

        segments = split(spelled, start)
        terminated = F.filter(
            segments, lambda segment, i: (i > 0) & segment.contains(end)
        )
        return when(
            spelled.contains(start), transform(terminated, to_passage)
        ).otherwise(array())

    return concat(
        *(
            extract_between(*(phrase.replace(" ", "") for phrase in pair))
            for pair in PASSAGE_DELIMITERS
        )
    )


def _split_into_parts(
    texts: DataFrame, key: Column, extents: Sequence[str]
) -> DataFrame:
    """Strip each text and explode it into rows of ``key``, ``extent`` and ``part``."""
    stripped = col("squeezed")
    parts_by_extent = {
        "text": array(stripped),
        "passage": _let(_normalise_spelling(stripped), _extract_passages),
        "paragraph": split(stripped, "\n\n+"),
        "line": split(stripped, "\n"),
    }
    structs = (
        struct(lit(name).alias("extent"), parts_by_extent[name].alias("parts"))
        for name in extents
    )
    keyed = texts.select(key.alias("key"), _strip_non_alphanumeric().alias("squeezed"))
    extent_rows = keyed.select("key", inline_outer(array(*structs)))
    return extent_rows.select("key", "extent", explode_outer("parts").alias("part"))


def build_catalogue(texts: DataFrame, extents: Sequence[str] = ("text",)) -> DataFrame:
    """Compute ``licence``, ``digest`` and canonical ``size`` from rows of ``licence`` and ``text``.

    Rows with a null licence or empty canonical text are dropped. Combine catalogues with ``union``.
    """
    parts = _split_into_parts(texts, col("licence"), extents)
    canonical = parts.select("key", _canonicalise(col("part")).alias("canonical"))
    return canonical.filter("key IS NOT NULL AND canonical != ''").selectExpr(
        "key AS licence",
        "sha2(canonical, 256) AS digest",
        "bigint(length(canonical)) AS size",
    )


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Return the catalogue of common long and short licences, file headers and one-line notices."""

    def create_df(rows: Iterable[tuple], *columns: str) -> DataFrame:
        return spark.createDataFrame(
            pa.table(list(zip(*rows, strict=True)), list(columns))
        )

    short_licences = build_catalogue(create_df(iter_licence_texts(), "licence", "text"))
    return short_licences.unionByName(
        create_df(LONG_LICENCE_DIGESTS, "licence", "size", "digest")
    )


def load_catalogue(
    spark: SparkSession, directory: str, extents: Sequence[str] = ("text",)
) -> DataFrame:
    """Load a catalogue from ``<licence>.txt`` files, such as those of the SPDX licence list."""
    files = spark.read.text(directory, wholetext=True)
    escaped_name = replace("_metadata.file_name", lit("+"), lit("%2B"))
    licence_id = regexp_replace(url_decode(escaped_name), r"\.txt$", "")
    return build_catalogue(
        files.select(licence_id.alias("licence"), col("value").alias("text")), extents
    )


def find_licences(documents: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match each document's full text and whole passages, paragraphs and lines to the catalogue.

    Returns ``row_key``, ``licence`` and the ``extent`` that matched. A passage is a licence's terms
    embedded in a longer file, so the surrounding text may add further terms. A text shared by two
    licences matches both.
    """
    known_digests = materialise(catalogue.distinct().coalesce(1), "licence-digests")
    max_size = known_digests.agg(F.max("size")).first()[0] or 0
    parts = _split_into_parts(
        documents, row_key(), ("text", "passage", "paragraph", "line")
    )
    # Canonicalisation only shortens a part slightly, so much longer parts cannot match.
    candidates = parts.filter(
        length(replace("part", lit("\n"))).between(1, 2 * max_size + 600)
    )
    # A non-nullable join key stops Spark from recomputing the digest for a null check.
    digest = coalesce(sha2(_canonicalise(col("part")), 256), lit(""))
    matches = candidates.withColumn("digest", digest).join(known_digests, "digest")
    return matches.select(col("key").alias(ROW_KEY), "licence", "extent")


def build_licence_report(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each document's sorted ``licences``, their strictest ``category``, and ``whole_text``.

    ``whole_text`` is true if the entire document is a licence, in which case any notices it quotes
    are ignored. "All rights reserved" is reported only if no licence is granted. Unmatched
    documents get no licences and the category "none"; uncategorised licences give "other".
    """
    document_matches = matches.groupBy(ROW_KEY).agg(
        sort_array(collect_set("licence")).alias("found"),
        expr(
            "sort_array(collect_set(licence) FILTER (WHERE extent = 'text')) AS entire"
        ),
        expr("max(extent = 'text') AS is_whole"),
    )
    effective_licences = when(col("is_whole"), col("entire")).when(
        size("found") > 1, array_remove("found", ALL_RIGHTS_RESERVED)
    )
    report = join_findings(documents, document_matches).withColumn(
        "licences", coalesce(effective_licences, "found", array().cast("array<string>"))
    )
    category = when(size("licences") == 0, "none")
    for name, pattern in _CATEGORIES.items():
        in_category = expr(
            f"exists(licences, licence -> licence RLIKE {literal(pattern)})"
        )
        category = category.when(in_category, name)
    return report.select(
        "doc_id",
        "licences",
        category.otherwise("other").alias("category"),
        coalesce("is_whole", lit(False)).alias("whole_text"),
    )
