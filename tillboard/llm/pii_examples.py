"""Default synthetic training data for the PII detector, for corpora without annotated spans.

All values are randomly generated from templates, so no real personal data is trained on or shipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The character set for each template placeholder. All other characters are literals.
PLACEHOLDER_CHARS = {
    "#": "0123456789",
    "%": "23456789",
    "&": "0123456789abcdef",
    "?": "abcdefghijklmnopqrstuvwxyz",
}

HARD_NEGATIVE = "lookalike"

# Maps each kind to its value templates and the context phrases that precede a value.
FORMATS = {
    "email": (
        "????? [at] ?????? [dot] com|????(at)?????.org|???.???? at ????? dot net"
        "|??é??@?????.fr|?ü????@??????.de|?????## @ ?????.com|???? AT ???? DOT co DOT uk",
        "Email: |write to |Contact: |correo |E-Mail ",
    ),
    "ip": (
        "2001:&&&&:&&&:&&&&:&&&&:&&&&:&&&:&&&&|fe80::&&&&:&&&:&&&&:&&&&|2a0#:&&&:&&::&&&&",
        "IP |client |logged in from |host ",
    ),
    "card": (
        "4###############|5###############|################|4### #### #### ####"
        "|5###-####-####-####|4###.####.####.####|37## ###### #####",
        "card |Visa |paid with |Kreditkarte |tarjeta ",
    ),
    "phone": (
        "(%##) %##-####|%##-%##-####|%##.%##.####|1-%##-%##-####|%##%######|0## #### ####"
        "|0# ## ## ## ##|0###/#######|0#### ######|%## ### ###|00## ### #######",
        "Phone: |call |Tel. |mobile |Fax |teléfono ",
    ),
    "iban": (
        "DE## #### #### #### #### ##|DE####################|GB## BANK #### #### #### ##"
        "|FR## #### #### #### #### #### ###|ES######################|NL##BANK##########",
        "IBAN |account |transfer to |Konto ",
    ),
    "ssn": (
        "###-##-####|###-##-####|### ## ####",
        "SSN |social security number |taxpayer ",
    ),
    HARD_NEGATIVE: (
        "20##-0#-1#|1#/0#/20##|2#.0#.19##|19##-20##|20##-0#-2# 1#:3#:4#|1#:2#:3#|#.#.#.#####"
        "|978-#-##-######-#|978##########|16########|17###########|#.########|#######.##"
        "|# ### ###|##.###.###|########|#########|############|####################"
        "|## ## ### # ##|# # # # # # # #|19## 19## 20## 20##|###-###|####-#####|%##.%##.%##.###"
        "|&&&&########&&&&&&&&&&&&&&&&&&&&&&&&&&&&|#########&&&&&&&&&&&&&&&&&&&&&&&"
        "|&&&&&&&&&&&&&&&&&&&&&a##########|&&:&&:&&:&&:&&:&&|????? @ ?????|?????@v#"
        "|##.######|AB##########|## @ ##",
        "order |invoice |ISBN |version |total $|on |tracking |ref #|timestamp |pages |serial ",
    ),
}

# Neutral context that gives no signal about a value's kind.
PREFIXES = '|it is |and then |see "|here: |der |avec |y el |\n'
SUFFIXES = '|.| and so on|, which|" it says| et la|\nThe'


def generate_synthetic_examples(spark: SparkSession, count: int) -> DataFrame:
    """Generate short texts with ground-truth ``spans``: half contain PII, half a hard negative."""

    def choose_by_hash(options: Column, *seed: Column) -> Column:
        return options[F.pmod(F.xxhash64("id", *seed), F.size(options)).cast("int")]

    def choose_from_delimited(options: Column, salt: str) -> Column:
        return choose_by_hash(F.split(options, r"\|"), F.lit(salt))

    def to_map_literal(entries: dict[str, str]) -> Column:
        return F.map_from_arrays(F.lit(list(entries)), F.lit(list(entries.values())))

    def fill_placeholder(symbol: Column, index: Column) -> Column:
        charset = F.coalesce(
            F.try_element_at(to_map_literal(PLACEHOLDER_CHARS), symbol), symbol
        )
        return choose_by_hash(F.split(charset, ""), index)

    kind = F.col("kind")
    templates, context_phrases = (
        to_map_literal(dict(zip(FORMATS, column)))[kind]
        for column in zip(*FORMATS.values())
    )
    kinds = [*FORMATS, *[HARD_NEGATIVE] * (len(FORMATS) - 2)]
    start = F.length("opening")
    span = F.struct(
        start.alias("start"), (start + F.length("value")).alias("end"), kind
    )
    return (
        spark.range(count)
        .withColumn("kind", choose_by_hash(F.lit(kinds)))
        .select(
            "kind",
            choose_from_delimited(
                F.when(F.col("id") % 2 == 0, context_phrases).otherwise(PREFIXES), "cue"
            ).alias("opening"),
            F.array_join(
                F.transform(
                    F.split(choose_from_delimited(templates, "mask"), ""),
                    fill_placeholder,
                ),
                "",
            ).alias("value"),
            choose_from_delimited(F.lit(SUFFIXES), "closing").alias("closing"),
        )
        .select(
            F.concat("opening", "value", "closing").alias("text"),
            F.filter(F.array(span), lambda x: x["kind"] != HARD_NEGATIVE).alias(
                "spans"
            ),
        )
    )
