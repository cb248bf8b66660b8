"""Annotated sentences with synthetic PII and hard negatives, for training when no real annotations are available."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    map_from_arrays,
    pmod,
    replace,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    xxhash64,
)

from pitchwire.functions.columns import sql_literal
from pitchwire.llm.pii.candidates import extract_digits, luhn_remainder

# Format placeholders: each is replaced by a random character from its alphabet, and `!` by a Luhn check digit.
_ALPHABETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}

# Each template is (PII kind or None for negatives, value formats, context cues that may precede the value).
# Formats shared with negatives count as PII only after a cue.
_EXAMPLE_TEMPLATES = (
    (
        "email",
        (
            "~~~~~ [at] ~~~~~~ [dot] com",
            "~~~.~~~~(at)~~~~~.org",
            "~~~~##[at]~~~~[dot]co[dot]uk",
        ),
        ("", "mail: ", "write to ", "correo "),
    ),
    (
        "ip",
        (
            "2001:db8:%%%%:%%%:%%%%:%%%%:%%:%%%%",
            "2001:db8::%%%%",
            "fe80::%%%:%%%%:%%%%:%%%%",
        ),
        ("", "IP ", "client address: "),
    ),
    (
        "card",
        ("37## ###### ####!", "34############!", "36##-######-###!", "4###########!"),
        ("", "card ", "Amex: ", "carte ", "tarjeta "),
    ),
    (
        "phone",
        (
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
            "0## #### ####",
            "0###/#######",
        ),
        ("", "", "call ", "Tel. ", "téléphone : "),
    ),
    (
        "phone",
        ("##########", "### ### ###", "###-####"),
        ("phone: ", "call me on ", "Telefon ", "llame al ", "fax "),
    ),
    (
        "iban",
        (
            "DE## #### #### #### #### ##",
            "FR#########################",
            "GB## ^^^^ #### #### #### ##",
        ),
        ("", "IBAN ", "Konto: "),
    ),
    ("national_id", ("###-##-####",), ("", "SSN ", "social security number ")),
    ("national_id", ("#########", "### ## ####"), ("SSN: ", "taxpayer id ")),
    (
        "secret",
        (
            "AKIA#" + "^" * 15,
            "ghp_#" + "*" * 35,
            "sk-#" + "*" * 31,
            "xoxb-####-" + "*" * 20,
        ),
        ("", "", "key ", "token="),
    ),
    (
        "secret",
        (
            "#" + "%" * 15,
            "#" + "%" * 19,
            "#" + "%" * 31,
            "#" + "%" * 39,
            "#" + "*" * 12,
            "*" * 23 + "#",
        ),
        (
            "password=",
            "Passwort: ",
            'token = "',
            "api_key: '",
            "Bearer ",
            "the secret is ",
        ),
    ),
    (
        None,
        (
            "#" + "%" * 11,
            "#" + "%" * 31,
            "#" + "%" * 39,
            "%%%%%%%#-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
        ),
        ("", "", "commit ", "checksum: ", 'sha = "', "id="),
    ),
    (
        None,
        (
            "##########",
            "#########",
            "978-#-###-#####-#",
            "############",
            "1###############",
            "AB##^^^^^^^^",
        ),
        ("", "", "order ", "invoice no. ", "ISBN ", "tracking: "),
    ),
    (
        None,
        ("###-##-####", "###-###-####", "4###########!"),
        ("part ", "order ", "ref: "),
    ),
    (
        None,
        (
            "20##-0#-1#",
            "1#/0#/20##",
            "0#.0#.19##",
            "19##-20##",
            "1#:##:##",
            "20##-0#-2# 1#:##",
            "0#:##:##",
        ),
        ("", "", "date: ", "on "),
    ),
    (
        None,
        (
            "##",
            "####",
            "#####",
            "## ### ###",
            "### ### ###",
            "###.###.###",
            "####.##",
            "##-##",
            "## ## ## ##",
        ),
        ("", "", "total ", "price: ", "score "),
    ),
    (
        None,
        (
            "~~~~~-~~~~~~-20##",
            "~~~/~~~~~/#####",
            "~~~~_~~~~~~_v#",
            "1#.#.9###.###",
            "+#.##",
            "+## ###",
        ),
        ("", "", "version ", "see "),
    ),
)
_SENTENCE_PREFIXES = (
    "",
    "As noted before, ",
    "Voir aussi ",
    "Weitere Angaben folgen.\n",
    "y luego ",
    "it was (",
    "Details: ",
)
_SENTENCE_SUFFIXES = (
    "",
    ".",
    " and more.",
    ", merci.",
    '" oder so',
    ")\nNext line",
    "!! ",
)


def generate_annotated_examples(spark: SparkSession, count: int = 6000) -> DataFrame:
    """Generate `count` deterministic sentences as rows of `doc_id`, `text` and `spans` (`kind`, `start`, `end`)."""

    def hash_index(size: Column | int, *salt: Column) -> Column:
        return pmod(xxhash64("id", *salt), lit(size)).cast("int")

    def sample_element(options: Column, salt: str) -> Column:
        return options[hash_index(F.size(options), lit(salt))]

    def array_literal(values: tuple) -> Column:
        return expr(sql_literal(values))

    def fill_placeholder(char: Column, position: Column) -> Column:
        alphabets = map_from_arrays(
            array_literal(tuple(_ALPHABETS)), array_literal(tuple(_ALPHABETS.values()))
        )
        alphabet = coalesce(try_element_at(alphabets, char), char)
        return substring(alphabet, hash_index(length(alphabet), position) + 1, 1)

    kind, formats, cues = (
        array_literal(column)[hash_index(len(_EXAMPLE_TEMPLATES))]
        for column in zip(*_EXAMPLE_TEMPLATES)
    )
    samples = spark.range(count, numPartitions=2).select(
        col("id").alias("doc_id"),
        kind.alias("kind"),
        concat(
            sample_element(array_literal(_SENTENCE_PREFIXES), "opening"),
            sample_element(cues, "lead"),
        ).alias("before"),
        array_join(
            transform(split(sample_element(formats, "format"), ""), fill_placeholder),
            "",
        ).alias("value"),
        sample_element(array_literal(_SENTENCE_SUFFIXES), "ending").alias("after"),
    )
    check_digit = (
        10 - luhn_remainder(concat(extract_digits(col("value")), lit("0")))
    ) % 10
    span = struct(
        "kind",
        length("before").alias("start"),
        (length("before") + length("value")).alias("end"),
    )
    return samples.select(
        "doc_id",
        concat(
            "before", replace("value", lit("!"), check_digit.cast("string")), "after"
        ).alias("text"),
        F.filter(array(span), lambda annotation: annotation.kind.isNotNull()).alias(
            "spans"
        ),
    )
