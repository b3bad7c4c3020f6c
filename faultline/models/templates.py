"""Log template mining for unparsed lines, with proposed regex patterns for their fields.

Timestamps and numbers are masked by regex, which reduces the lines to far fewer distinct messages in one
aggregation. Other variable tokens are detected in two ways. Rare tokens are masked when several messages
match on all their other tokens, which finds ids and names. Any token is masked when several messages
differ only in that token. Messages are grouped by hash and never compared pairwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.fields import (
    STANDARD_FIELDS,
    NUMBER_PATTERN,
    TIMESTAMP_PATTERN,
    Field,
)
from faultline.operators.joins import skew_join, with_group_aggregates
from faultline.operators.parse import parse_lines
from faultline.workspace import materialize

# Maps each placeholder name to its regex pattern and column type.
_PLACEHOLDER_TYPES = {
    "time": (TIMESTAMP_PATTERN, "timestamp"),
    "id": (r"\d+", "bigint"),
    "number": (NUMBER_PATTERN, "double"),
    "word": (r"\S+", "string"),
}
# Masks for the placeholder types detectable by regex, applied in this order. Digits within a word are not masked.
_MASK_PATTERNS = {
    "time": TIMESTAMP_PATTERN,
    "id": r"(?<=\[)\d+(?=\])",
    "number": rf"(?<!\w)(?>{NUMBER_PATTERN})(?![A-Za-z_]*\d)",
}
_PLACEHOLDER_PATTERN = f"<({'|'.join(_PLACEHOLDER_TYPES)})>"
_WORD_PLACEHOLDER = "<word>"


def find_unparsed_lines(
    lines: DataFrame, fields: Sequence[Field] = STANDARD_FIELDS
) -> DataFrame:
    """Return the non-blank lines that lack a valid value for at least one of ``fields``."""
    has_null_field = reduce(or_, (F.isnull(field.name) for field in fields))
    parsed_df = parse_lines(lines, fields, keep=["uploaded_at", "line"])
    return parsed_df.filter(has_null_field & F.col("line").rlike(r"\S")).select(
        "uploaded_at", "line"
    )


def learn_templates(lines: DataFrame, min_variants: int = 5) -> DataFrame:
    """Return one row per template mined from ``lines``. Every line belongs to exactly one template.

    Each row has ``n_lines``, the first and last upload times, an ``example``, a ``line_pattern`` that matches
    all its lines and the proposed ``fields``, as JSON for ``fields_from_json``. A token becomes a field if
    it takes at least ``min_variants`` distinct values in otherwise identical messages.
    """
    messages = materialize(
        _merged(
            lines.select(
                _mask_variables(F.col("line")).alias("template"),
                F.lit(1).alias("n_lines"),
                F.col("uploaded_at").alias("first_uploaded_at"),
                F.col("uploaded_at").alias("last_uploaded_at"),
                F.col("line").alias("example"),
            )
        )
    )
    messages = _apply_generalisations(
        messages, _mask_rare_tokens(messages, min_variants)
    )
    while not (
        generalisations := materialize(_mask_varying_token(messages, min_variants))
    ).isEmpty():
        messages = _apply_generalisations(messages, generalisations)
    return _add_regex_patterns(messages)


def _mask_variables(line: Column) -> Column:
    # Literal placeholder text in a line must not be mistaken for a field of that type.
    text = F.trim(F.regexp_replace(line, r"\s+", " "))
    text = F.regexp_replace(
        text, rf"(?<!\S)\S*{_PLACEHOLDER_PATTERN}\S*", _WORD_PLACEHOLDER
    )
    for kind, pattern in _MASK_PATTERNS.items():
        text = F.regexp_replace(text, pattern, f"<{kind}>")
    return text


def _merged(messages: DataFrame) -> DataFrame:
    return messages.groupBy("template").agg(
        F.sum("n_lines").alias("n_lines"),
        F.min("first_uploaded_at").alias("first_uploaded_at"),
        F.max("last_uploaded_at").alias("last_uploaded_at"),
        F.min("example").alias("example"),
    )


def _apply_generalisations(
    messages: DataFrame, generalisations: DataFrame
) -> DataFrame:
    """Replace templates with their ``general`` form, matched on ``fingerprint``, and merge the resulting duplicates."""
    joined_df = messages.withColumn("fingerprint", _template_fingerprint()).join(
        generalisations, "fingerprint", "left"
    )
    return materialize(
        _merged(joined_df.withColumn("template", F.coalesce("general", "template")))
    )


def _tokenize(template_col: str = "template") -> Column:
    return F.split(template_col, " ")


def _template_fingerprint() -> Column:
    """XOR the hashes of a template's (position, token) pairs, so any one token can be removed with another XOR."""
    hashes = F.transform(
        _tokenize(), lambda token, position: F.xxhash64(position, token)
    )
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x))


def _explode_tokens(messages: DataFrame) -> DataFrame:
    """Return one row per template token. ``is_literal`` is true if the token contains no placeholder."""
    templates = messages.select(
        _template_fingerprint().alias("fingerprint"),
        F.size(_tokenize()).alias("n_words"),
        "template",
    )
    tokens = templates.select(
        "fingerprint", "n_words", F.posexplode(_tokenize()).alias("place", "word")
    )
    return tokens.withColumn("is_literal", ~F.col("word").rlike(_PLACEHOLDER_PATTERN))


def _is_specific_enough() -> Column:
    """Check that at most half of a ``general`` template's tokens are ``<word>``, so unrelated messages do not merge."""
    return 2 * F.size(
        F.array_remove(_tokenize("general"), _WORD_PLACEHOLDER)
    ) >= F.size(_tokenize("general"))


def _mask_rare_tokens(messages: DataFrame, min_variants: int) -> DataFrame:
    """Mask all of a message's rare tokens at once, if at least ``min_variants`` messages then share a template."""
    tokens = with_group_aggregates(
        _explode_tokens(messages), ["n_words", "place", "word"], n_messages=F.count("*")
    )
    masked_token = F.when(
        F.col("is_literal") & (F.col("n_messages") < min_variants), _WORD_PLACEHOLDER
    ).otherwise(F.col("word"))
    sorted_tokens = F.sort_array(
        F.collect_list(F.struct("place", masked_token.alias("word")))
    )
    candidates = tokens.groupBy("fingerprint").agg(
        F.array_join(sorted_tokens.word, " ").alias("general")
    )
    support_df = with_group_aggregates(
        materialize(candidates.filter(_is_specific_enough())),
        ["general"],
        n_messages=F.count("*"),
    )
    return support_df.filter(F.col("n_messages") >= min_variants).select(
        "fingerprint", "general"
    )


def _mask_varying_token(messages: DataFrame, min_variants: int) -> DataFrame:
    """Mask a token if otherwise identical templates have ``<word>`` or at least ``min_variants`` values there."""
    context_hash = F.col("fingerprint").bitwiseXOR(F.xxhash64("place", "word"))
    tokens = _explode_tokens(messages).withColumn("context", context_hash)
    is_variable = (F.count_if("is_literal") >= min_variants) | F.some(
        F.col("word") == _WORD_PLACEHOLDER
    )
    variable_positions = (
        tokens.groupBy("context", "place")
        .agg(is_variable.alias("varies"))
        .filter("varies")
    )
    candidates = skew_join(
        tokens.filter("is_literal"), variable_positions, ["context", "place"]
    )
    masked_tokens = F.transform(
        _tokenize(),
        lambda token, position: F.when(
            position == F.col("chosen"), _WORD_PLACEHOLDER
        ).otherwise(token),
    )
    return (
        messages.withColumn("fingerprint", _template_fingerprint())
        .join(
            candidates.groupBy("fingerprint").agg(F.max("place").alias("chosen")),
            "fingerprint",
        )
        .select("fingerprint", F.array_join(masked_tokens, " ").alias("general"))
        .filter(_is_specific_enough())
    )


def _add_regex_patterns(templates: DataFrame) -> DataFrame:
    patterns = F.create_map(
        *(
            F.lit(text)
            for kind, (pattern, _) in _PLACEHOLDER_TYPES.items()
            for text in (kind, f"({pattern})")
        )
    )
    data_types = F.create_map(
        *(
            F.lit(text)
            for kind, (_, data_type) in _PLACEHOLDER_TYPES.items()
            for text in (kind, data_type)
        )
    )

    def literal_to_regex(text: Column) -> Column:
        return F.replace(
            F.regexp_replace(text, r"[\\^$.|?*+()\[\]{}]", r"\\$0"),
            F.lit(" "),
            F.lit(r"\s+"),
        )

    def propose_field(kind: Column, position: Column) -> Column:
        """Build a field named after the preceding word, with a regex anchored on that word and its trailing punctuation."""
        prefix = F.regexp_extract(
            F.get("texts", position), r"(?<![A-Za-z_])[A-Za-z_]++[^A-Za-z_]*+\z", 0
        )
        field_name = F.nullif(
            F.lower(F.regexp_extract(prefix, "[A-Za-z_]+", 0)), F.lit("")
        )
        anchored_pattern = F.concat(
            F.lit("(?<![A-Za-z_])"), literal_to_regex(prefix), patterns[kind]
        )
        return F.struct(
            F.when(kind == "time", "event_timestamp")
            .otherwise(field_name)
            .alias("name"),
            F.when(kind == "time", patterns[kind])
            .otherwise(anchored_pattern)
            .alias("pattern"),
            data_types[kind].alias("data_type"),
        )

    def find_first_proposal(name: Column) -> Column:
        return F.element_at("proposals", F.array_position("names", name).cast("int"))

    regex_parts = F.zip_with(
        "texts",
        "kinds",
        lambda text, kind: F.concat_ws("", literal_to_regex(text), patterns[kind]),
    )
    return (
        templates.withColumns(
            {
                "texts": F.split("template", _PLACEHOLDER_PATTERN),
                "kinds": F.regexp_extract_all("template", F.lit(_PLACEHOLDER_PATTERN)),
            }
        )
        .withColumn("proposals", F.transform("kinds", propose_field))
        .withColumn("names", F.transform("proposals", lambda field: field["name"]))
        .select(
            *templates.columns,
            F.concat(
                F.lit(r"\A\s*"), F.array_join(regex_parts, ""), F.lit(r"\s*\z")
            ).alias("line_pattern"),
            F.to_json(
                F.transform(
                    F.array_distinct(F.array_compact("names")), find_first_proposal
                )
            ).alias("fields"),
        )
    )
