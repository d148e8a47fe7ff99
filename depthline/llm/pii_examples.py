"""Synthetic training sentences for the PII model, for use when no annotated text is available.

Every value is generated from a mask by hashing the row id, so no real personal data is used.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depthline.llm.expressions import find_all, let, typed_literal
from depthline.llm.pii_candidates import CHECKSUMS

# Mask placeholders and the alphabets they are sampled from. `==` stands for two check digits.
MASK_ALPHABETS = {
    "#": string.digits,
    "%": "2345678",
    "~": "0123456789abcdef",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}

NEUTRAL_PREFIXES = (
    "",
    "and then ",
    "it was ",
    "siehe ",
    "voir aussi ",
    "one more line.\n",
    "(",
    "a | ",
)
NON_PII_PREFIXES = (
    "order ",
    "Invoice no. ",
    "ISBN ",
    "serial: ",
    "ticket #",
    "tracking number ",
    "timestamp=",
    "commit ",
    'checksum = "',
    "sha: ",
)
PII_PREFIXES = {
    "email": ("email: ", "Write to ", "contact "),
    "ip": ("IP address ", "login from ", "host="),
    "card": ("card number ", "Visa: ", "credit card "),
    "phone": ("Call me on ", "Tel: ", "phone ", "mobile number is "),
    "national_id": ("SSN: ", "social security number "),
    "iban": ("IBAN: ", "transfer to account "),
    "secret": (
        'token = "',
        "API_KEY=",
        "Authorization: Bearer ",
        "password: ",
        "the secret is ",
    ),
}
SUFFIXES = ("", ".", ", thanks", " and so on", "\nNext line", '"', ")")

# Masks labeled as PII in any context, unless they follow a non-PII prefix.
UNAMBIGUOUS_MASKS = {
    "email": (
        "?????.????@??????.com",
        "?????? [at] ????? [dot] org",
        "????##(at)???????.net",
    ),
    "ip": ("1##.%#.1##.%", "2001:db8:~~~~::~~#", "2~~~:~~~~:~~~:~:~~~~:~~~~:~~:~~~~"),
    "card": (
        "4#############==",
        "5### #### #### ##==",
        "37## ###### ###==",
        "37###########==",
    ),
    "phone": ("+%# ### #######", "(%##) %##-####", "%##-%##-####", "%##.%##.####"),
    "national_id": ("1##-%#-%###",),
    "iban": ("DE##################==", "NL## ^^^^ #### #### =="),
    "secret": ("sk_" + "*" * 30 + "#?#", "*" * 37 + "?#?"),
}
# Masks labeled as PII only when they follow a PII prefix.
AMBIGUOUS_MASKS = {
    "card": ("#" * 16, "#### #### #### ####"),
    "phone": ("%#########", "0%# ########", "0%## ### ####"),
    "national_id": ("1########", "1## ## ####"),
    "secret": ("~" * 32, "~" * 40, "~" * 64, "^" * 20),
}
# Masks that resemble PII but are never labeled as PII.
HARD_NEGATIVE_MASKS = (
    "9##.4##.#.##",
    "0.################",
    "##:##:##",
    "~~:~~:~~:~~",
    "+# ###",
    "?" * 22,
    "??????-????-???????-??????",
    "????/??????/v#/??????_?????",
    "????????_??????_????_20##",
    "-" * 24,
)


def generate_examples(spark: SparkSession, n_examples: int = 6000) -> DataFrame:
    """Generate `n_examples` rows of `text` with labeled PII `spans` (`kind`, `start`, `end`)."""
    cases = _build_cases()
    case_array = typed_literal(
        cases, "array<struct<kind: string, mask: string, leads: array<string>>>"
    )
    checksum_masks = {kind: UNAMBIGUOUS_MASKS[kind] for kind in CHECKSUMS}

    df = spark.range(0, n_examples, 1, 4).withColumn(
        "case", case_array[F.col("id") % len(cases)]
    )
    df = df.select("id", "case.*").withColumn("drawn", _fill_mask(F.col("mask")))
    value = F.col("drawn")
    for kind, masks in checksum_masks.items():
        valid_value = _with_check_digits(F.col("drawn"), kind)
        value = F.when(F.col("mask").isin(*masks), valid_value).otherwise(value)
    df = df.withColumns(
        {"value": value, "lead": _pick_by_hash(F.col("leads"), F.lit("lead"))}
    )

    text = F.concat(
        "lead", "value", _pick_by_hash(F.lit(list(SUFFIXES)), F.lit("ending"))
    )
    start = F.length("lead").cast("long")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    use_uppercase = F.pmod(F.xxhash64("id"), F.lit(8)) == 0
    return df.select(
        F.when(use_uppercase, F.upper(text)).otherwise(text).alias("text"),
        F.filter(F.array(span), lambda s: s.kind.isNotNull()).alias("spans"),
    )


def _build_cases() -> list[dict]:
    """Pair each mask with prefixes and the resulting `kind` label, which is None for non-PII."""
    cases = [
        (None, mask, NEUTRAL_PREFIXES + NON_PII_PREFIXES)
        for mask in HARD_NEGATIVE_MASKS
    ]
    cases += [
        (None, mask, sum(PII_PREFIXES.values(), ())) for mask in HARD_NEGATIVE_MASKS
    ]
    for kind, prefixes in PII_PREFIXES.items():
        for mask in UNAMBIGUOUS_MASKS[kind]:
            cases += [(kind, mask, prefixes), (kind, mask, NEUTRAL_PREFIXES)]
            if kind in AMBIGUOUS_MASKS:
                cases.append((None, mask, NON_PII_PREFIXES))
        for mask in AMBIGUOUS_MASKS.get(kind, ()):
            cases += [
                (kind, mask, prefixes),
                (None, mask, NEUTRAL_PREFIXES),
                (None, mask, NON_PII_PREFIXES),
            ]
    return [
        {"kind": kind, "mask": mask, "leads": prefixes}
        for kind, mask, prefixes in cases
    ]


def _pick_by_hash(options: Column, salt: Column) -> Column:
    return options[F.pmod(F.xxhash64("id", salt), F.size(options)).cast("int")]


def _fill_mask(mask: Column) -> Column:
    char_lists = {
        placeholder: list(alphabet) for placeholder, alphabet in MASK_ALPHABETS.items()
    }
    alphabets = typed_literal(char_lists, "map<string, array<string>>")

    def sample_char(mask_char: Column, position: Column) -> Column:
        return _pick_by_hash(
            F.coalesce(alphabets[mask_char], F.array(mask_char)), position
        )

    return F.concat_ws("", F.transform(find_all(mask, "."), sample_char))


def _with_check_digits(template: Column, kind: str) -> Column:
    """Replace `==` in `template` with the first digit pair that gives a valid checksum."""

    def keep_first_valid(acc: Column, digits: Column) -> Column:
        candidate = F.replace(template, F.lit("=="), digits)
        return F.coalesce(
            acc, let(candidate, lambda value: F.when(CHECKSUMS[kind](value), value))
        )

    digit_pairs = F.lit([f"{number:02}" for number in range(100)])
    return F.aggregate(digit_pairs, F.lit(None).cast("string"), keep_first_valid)
