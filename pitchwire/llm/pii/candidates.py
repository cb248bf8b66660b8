"""Generate candidate PII spans and the features used to score them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from pitchwire.llm.expressions import let

KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "secret")
CONTEXT_CHARS = 32


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum modulo 10 of a short, non-empty digit string. Zero means the check digit is valid."""

    def to_luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.ascii(
                when(
                    index % 2 == 1, translate(digit, "0123456789", "0246813579")
                ).otherwise(digit)
            )
            - 48
        )

    terms = transform(split(reverse(digits), ""), to_luhn_term)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10


def _passes_luhn(value: Column, min_digits: int) -> Column:
    digits = extract_digits(value)
    return when(
        length(digits).between(min_digits, 19), luhn_remainder(digits) == 0
    ).otherwise(False)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from a pattern's leftmost non-overlapping matches. Those passing `certain` need no score."""

    kind: str
    pattern: str
    certain: Callable[[Column], Column] = lambda value: lit(False)


_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SPELLED_AT = r" ?[\[(]at[\])] ?"
_SPELLED_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"

# The first four match the standard formats. Their possessive quantifiers and lookbehinds do not change the matches,
# but keep matching time linear and stack depth constant on long runs.
GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET})+$"),
    ),
    CandidateGenerator(
        "card", "[0-9](?:[ -]?[0-9])++", lambda value: _passes_luhn(value, 16)
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(extract_digits(value)).between(8, 15),
    ),
    CandidateGenerator(
        "email",
        rf"(?i)(?<!{_EMAIL_LOCAL_CHARS}){_EMAIL_LOCAL_CHARS}++{_SPELLED_AT}[a-z0-9-]++(?:{_SPELLED_DOT}[a-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])"
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-]?[0-9]{2,8}+){1,4}(?!\w)",
    ),
    CandidateGenerator(
        "iban", r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)"
    ),
    CandidateGenerator(
        "national_id", r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"
    ),
    CandidateGenerator("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{12,}+"),
)
# Every candidate contains a match for this pattern, so texts without one are scanned only once.
_PREFILTER_PATTERN = r"[0-9@]|(?i:[\[(]at[\])])|:[:A-Fa-f]"

# Keywords that precede each kind of PII, or a likely false positive, in English, French, German and Spanish.
CONTEXT_KEYWORDS = {
    "email": "e?-?mail|courriel|correo|contact|write",
    "ip": "ip|ipv6|host|client|server|address|adresse",
    "card": "card|visa|amex|mastercard|carte|karte|tarjeta",
    "phone": "phone|tel|tél|téléphone|telefon|teléfono|mobile|fax|call|appelez|llame",
    "iban": "iban|account|compte|konto|cuenta",
    "national_id": "ssn|social security|taxpayer",
    "secret": "password|passwd|pwd|passwort|secret|token|key|bearer|passe|contraseña",
    "harmless": "order|invoice|isbn|version|commit|checksum|sha|md5|uuid|ref|tracking|price|total|date|score|part",
}

_SHAPE_PATTERNS = {
    "starts_with_zero": "^0",
    "starts_like_card": "^[3-6]",
    "starts_with_bracket": r"^\(",
    "starts_with_vendor_prefix": "^(?:AKIA|ASIA|AIza|gh[pousr]_|[sp]k[-_]|xox[abp]-)",
    "like_a_date": r"^(?:(?:19|20)\d\d[./ -]\d|\d\d[./-]\d\d[./-](?:19|20)\d\d$)",
    "grouped_3_2_4": r"^\d{3}[ -]\d\d[ -]\d{4}$",
    "grouped_3_3_4": r"^\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}$",
    "hexadecimal": "^[0-9A-Fa-f]+$",
}
_CHAR_CLASSES = {
    "digits": "0-9",
    "lower": "a-z",
    "upper": "A-Z",
    "spaces": " ",
    "dots": ".",
    "dashes": "-",
    "colons": ":",
}


def features() -> dict[str, Column]:
    """Return feature expressions for a candidate's `generator`, its `value`, and the context `before` and `after`."""
    value = col("value")
    before = col("before")
    after = col("after")
    counts = {
        name: length(regexp_replace(value, f"[^{chars}]+", ""))
        for name, chars in _CHAR_CLASSES.items()
    }
    return {
        **{
            f"generator_{index}": col("generator") == index
            for index in range(len(GENERATORS))
        },
        "length": length(value),
        **counts,
        **{name: value.rlike(pattern) for name, pattern in _SHAPE_PATTERNS.items()},
        "passes_luhn": _passes_luhn(value, 13),
        **{
            f"{name}_cue": before.rlike(rf"(?iu)(?<!\pL)(?:{words})(?!\pL)")
            for name, words in CONTEXT_KEYWORDS.items()
        },
        "assigned": before.rlike(r"""[=:]\s*["']?\z"""),
        "joined_before": before.rlike(r"[\pL\d][./-]?\z"),
        "joined_after": after.rlike(r"^[./,:-]?[\pL\d]"),
    }


def generate_candidates(texts: DataFrame) -> DataFrame:
    """Return one row per candidate span: `doc_id`, `kind`, `start`, `end`, `certain` and a `features` array.

    Input `doc_id`s must be unique. Spark does not return match offsets, so they are computed as a running sum of
    the lengths of the matches and the gaps between them.
    """
    text = col("text")

    def find_matches(pattern: str) -> Column:
        def zip_with_gaps(values: Column, gaps: Column) -> Column:
            def build_match(value: Column, index: Column) -> Column:
                return struct(
                    value.alias("value"),
                    length(gaps[index]).alias("gap"),
                    right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
                    left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
                )

            return transform(values, build_match)

        def add_context(values: Column) -> Column:
            return when(
                size(values) > 0,
                let(split(text, pattern), lambda gaps: zip_with_gaps(values, gaps)),
            )

        return let(regexp_extract_all(text, lit(pattern), 0), add_context)

    def select_by_generator(
        build_expr: Callable[[CandidateGenerator], Column],
    ) -> Column:
        return coalesce(
            *(
                when(col("generator") == i, build_expr(gen))
                for i, gen in enumerate(GENERATORS)
            )
        )

    matches = array(*(find_matches(generator.pattern) for generator in GENERATORS))
    window = (
        Window.partitionBy("doc_id", "generator")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        texts.filter(text.rlike(_PREFILTER_PATTERN))
        .select("doc_id", posexplode(matches).alias("generator", "matches"))
        .select("doc_id", "generator", posexplode("matches").alias("number", "match"))
        .select("doc_id", "generator", "number", "match.*")
        .withColumns(
            {
                "kind": select_by_generator(lambda generator: lit(generator.kind)),
                "certain": select_by_generator(
                    lambda generator: generator.certain(col("value"))
                ),
                "features": array(
                    *(feature.cast("int") for feature in features().values())
                ),
                "length": length("value"),
            }
        )
        .withColumn("end", F.sum(col("gap") + col("length")).over(window))
        .selectExpr(
            "doc_id", "kind", "end - length AS start", "end", "certain", "features"
        )
    )
