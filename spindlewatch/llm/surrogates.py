"""Pseudonymise PII with keyed, format-preserving surrogates, using only Spark built-in functions.

Mentions are normalised to entities, so different spellings of a phone number or address resolve to
the same entity. Each entity gets a surrogate of the same kind, generated from an HMAC of its value
and retried if it collides with another entity's surrogate or a value in the corpus. Mentions of an
entity are therefore replaced consistently, and distinct entities stay distinct. Finally, the
surrogate is formatted to match each mention.

Given names map to other given names of the same gender and script. Other names preserve their
script, vowel pattern and gendered suffix. Numbers preserve their separators, phone numbers their
prefix, card numbers their network and checksum, MAC addresses their first byte, and email addresses
their top-level domain. IBANs preserve their country code and get valid check digits. Surrogates are
longer than their originals only when the corpus causes repeated collisions within a format.
"""

import hmac
from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count_if,
    desc,
    explode,
    flatten,
    isnull,
    least,
    left,
    length,
    lit,
    lower,
    lpad,
    map_from_arrays,
    map_from_entries,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    right,
    row_number,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from spindlewatch.llm import entities
from spindlewatch.llm.frames import (
    ROW_KEY,
    checkpoint,
    checkpoint_with_total,
    let,
    restore_column_names,
    set_aside,
    with_row_key,
)
from spindlewatch.operators.joins import prefiltered_left_join, lookup_join

ENTITY_KEY = ["kind", "value"]
DIGIT_KINDS = ("card", "ssn", "phone")
# Alphanumeric codes, compared ignoring case and the separators below.
CODE_KINDS = ("iban", "mac")
CODE_SEPARATOR = "[ :-]"
# Identify phone numbers by this many trailing digits, which excludes country and trunk prefixes.
PHONE_DIGITS = 9
# Widen an entity's surrogate format each time it has had this many collisions.
ATTEMPTS_PER_FORMAT = 3
MAX_ATTEMPTS = 64
HMAC_BLOCK_SIZE = 64
N_MAP_BUCKETS = 256


def replace_personal_data(
    docs: DataFrame, key: bytes, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Replace the PII in each document with surrogates.

    Returns one row per input row with the ``keep`` columns, the rewritten ``text`` and the distinct
    ``surrogates`` used in it.

    The result is deterministic for a given ``key`` and corpus. Anyone who can read the job's query
    plans can recompute surrogates. If a name appears in full or with a title, its standalone
    occurrences in that document are also replaced.

    Texts without PII, including null and empty ones, are returned unchanged. Duplicate rows and
    rows with a null ``doc_id`` are processed normally. Texts may have any length, empty input gives
    empty output, and an output column overwrites a ``keep`` column of the same name.
    """
    docs, passthrough_cols = set_aside(docs, keep)
    rows = with_row_key(docs, *passthrough_cols)
    mentions = checkpoint(_extract_mentions(rows))
    assignments = checkpoint(
        assign_surrogates(mentions.select(ENTITY_KEY).distinct(), key)
    )
    replacement = struct("mention", "kind", _format_surrogate().alias("surrogate"))
    bucket_entry = struct("shelf", map_from_arrays("swaps.mention", "swaps.surrogate"))
    output_surrogates = transform("swaps", lambda x: x.dropFields("mention"))
    replacements = (
        lookup_join(mentions, assignments, ENTITY_KEY, "variant")
        .repartition(*ROW_KEY)
        .groupBy(*ROW_KEY, _map_bucket(col("mention")).alias("shelf"))
        .agg(collect_list(replacement).alias("swaps"))
        .groupBy(*ROW_KEY)
        .agg(
            map_from_entries(collect_list(bucket_entry)).alias("shelves"),
            sort_array(flatten(collect_list(output_surrogates))).alias("surrogates"),
        )
    )
    replaced = prefiltered_left_join(rows, checkpoint(replacements), *ROW_KEY).select(
        *passthrough_cols,
        when(isnull("shelves"), col("text"))
        .otherwise(_replace_mentions())
        .alias("text"),
        coalesce("surrogates", array()).alias("surrogates"),
    )
    return restore_column_names(replaced, keep)


def assign_surrogates(entities_df: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct (``kind``, ``value``) entity."""
    value = col("value")
    surrogate = col("surrogate")
    name_mapping = _build_given_name_mapping(key)
    mapped_name = map_from_arrays(lit([*name_mapping]), lit([*name_mapping.values()]))[
        value
    ]
    is_given_name = col("kind") == "given_name"

    # Reserve each original value with a placeholder row so that it is never used as a surrogate.
    pending = entities_df.where(~is_given_name)
    reserved = pending.select(
        "kind", lit(None).alias("value"), value.alias("surrogate")
    )
    collision_window = Window.partitionBy("kind", "surrogate").orderBy(
        desc("settled"), "value"
    )
    is_available = (row_number().over(collision_window) == 1) & ~surrogate.isin(
        *name_mapping
    )
    for attempt in range(MAX_ATTEMPTS):
        seed = _hmac(key, concat_ws(":", "kind", lit(attempt), "value"))
        candidate = let(
            seed, lambda seed: _generate_candidate(seed, attempt // ATTEMPTS_PER_FORMAT)
        )
        assignments = (
            pending.select(
                *ENTITY_KEY, candidate.alias("surrogate"), lit(False).alias("settled")
            )
            .unionByName(reserved.withColumn("settled", lit(True)))
            .withColumn("settled", col("settled") | is_available)
        )
        assignments, n_pending = checkpoint_with_total(
            assignments, count_if(~col("settled"))
        )
        reserved = assignments.where("settled")
        pending = assignments.where("not settled")
        if not n_pending:
            given_names = entities_df.where(is_given_name).withColumn(
                "surrogate", mapped_name
            )
            return (
                reserved.where(value.isNotNull())
                .drop("settled")
                .unionByName(given_names)
            )
    raise ValueError("the corpus uses up nearly all numbers of some format")


def _extract_mentions(rows: DataFrame) -> DataFrame:
    """Extract each document's distinct mentions with their ``kind`` and normalised ``value``."""
    match = col("match")
    mention = col("mention")
    kind = col("kind")
    kind_cases = (
        when(match.rlike(f"^(?:{p})$"), name)
        for name, p in entities.PII_PATTERNS.items()
    )
    names = array_except(
        regexp_extract_all(match, lit(r"\p{L}+"), 0), lit(entities.TITLES)
    )
    name_kind = when(mention.isin(entities.ALL_GIVEN_NAMES), "given_name").otherwise(
        "name"
    )
    value = (
        when(kind == "phone", right(_extract_digits(mention), lit(PHONE_DIGITS)))
        .when(kind.isin(*DIGIT_KINDS), _extract_digits(mention))
        .when(kind.isin(*CODE_KINDS), _normalise_code(mention))
        .otherwise(lower(mention))
    )
    matches = regexp_extract_all("text", lit(entities.ENTITY_PATTERN), 0)
    return (
        rows.select(*ROW_KEY, explode(matches).alias("match"))
        .withColumn("kind", coalesce(*kind_cases))
        .withColumn(
            "mention", explode(when(kind.isNull(), names).otherwise(array(match)))
        )
        .withColumn("kind", coalesce(kind, name_kind))
        .select(*ROW_KEY, "mention", "kind", value.alias("value"))
        .distinct()
    )


def _build_given_name_mapping(key: bytes) -> dict[str, str]:
    """Build a keyed cyclic permutation of each name list: one-to-one, with no fixed points."""
    mapping = {}
    for names in entities.GIVEN_NAMES.values():
        shuffled = sorted(
            map(str.lower, names), key=lambda n: hmac.digest(key, n.encode(), sha256)
        )
        mapping.update(zip(shuffled, shuffled[1:] + shuffled[:1]))
    return mapping


def _hmac(key: bytes, message: Column) -> Column:
    padded_key = sha256(key).digest().ljust(HMAC_BLOCK_SIZE, b"\0")
    inner, outer = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    digest = unhex(sha2(concat(inner, message.cast("binary")), 256))
    return sha2(concat(outer, digest), 256)


def _generate_candidate(seed: Column, widening_level: int) -> Column:
    """Generate a candidate surrogate for the entity's ``value``."""
    kind, value = col("kind"), col("value")

    def scramble_stem(suffix_pattern: str) -> Column:
        stem = regexp_replace(value, suffix_pattern, "")
        padded = concat(
            repeat(regexp_extract(stem, "^[^@]{1,2}", 0), widening_level), stem
        )
        return concat(
            _scramble_text(padded, seed), regexp_extract(value, suffix_pattern, 0)
        )

    def scramble_digits_after(prefix_length: int) -> Column:
        rest = concat(
            substr(value, lit(prefix_length + 1)), lit("0" * (widening_level // 2))
        )
        return concat(value.substr(1, prefix_length), _scramble_text(rest, seed))

    return (
        when(kind == "name", scramble_stem(f"(?<=..)(?:{entities.GENDERED_SUFFIX})$"))
        .when(kind == "email", scramble_stem(r"\.[^.]+$"))
        .when(kind == "ip", _address(value, seed, same_lengths=not widening_level))
        .when(kind == "card", _generate_card_number(value, seed))
        .when(kind == "iban", _generate_iban(value, seed))
        .when(kind == "mac", concat(value.substr(1, 2), seed.substr(1, 10)))
        .when(kind == "phone", scramble_digits_after(2))
        .otherwise(scramble_digits_after(0))
    )


def _scramble_text(text: Column, seed: Column) -> Column:
    def scramble_char(char: Column, index: Column) -> Column:
        choices = (
            when(char.rlike(pattern), _pick_character(alphabet, xxhash64(seed, index)))
            for pattern, alphabet in entities.CHARACTER_CLASSES
        )
        return coalesce(*choices, char)

    return _map_characters(text, scramble_char)


def _address(value: Column, seed: Column, same_lengths: bool) -> Column:
    def generate_octet(original: Column, index: Column) -> Column:
        low, high = lit(1), lit(255)
        if same_lengths:
            bounds = lit([1, 10, 100, 255])
            low = bounds[length(original) - 1]
            high = bounds[length(original)]
        return (low + pmod(xxhash64(seed, index), high - low)).cast("string")

    return array_join(transform(split(value, r"\."), generate_octet), ".")


def _generate_card_number(value: Column, seed: Column) -> Column:
    """Generate a card number with the same first digit and Luhn remainder, preserving validity."""
    middle = _scramble_text(value.substr(lit(2), length(value) - 2), seed)

    def append_check_digit(payload: Column) -> Column:
        check_digit = pmod(
            _luhn_sum(value) - _luhn_sum(concat(payload, lit("0"))), lit(10)
        )
        return concat(payload, check_digit.cast("string"))

    return let(concat(value.substr(1, 1), middle), append_check_digit)


def _luhn_sum(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(number), ""), weight_digit)
    return aggregate(terms, lit(0), lambda acc, x: acc + x)


def _generate_iban(value: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid mod-97 check digits.

    The check digits make the number, with its letters read as 10 to 35, equal 1 modulo 97.
    """
    country = value.substr(1, 2)

    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    def build_iban(account: Column) -> Column:
        chars = split(concat(account, country, lit("00")), "")
        check_digits = 98 - aggregate(chars, lit(0), update_remainder)
        return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)

    return let(_scramble_text(substr(value, lit(5)), seed), build_iban)


def _format_surrogate() -> Column:
    """Format the ``surrogate`` to match the separators or letter case of the ``mention``."""
    mention = col("mention")
    surrogate = col("surrogate")

    def replace_digit(char: Column, index: Column) -> Column:
        from_end = length(_extract_digits(substr(mention, index + 1)))
        position = length("value") - from_end + 1
        # The last digit's replacement includes any extra digits from a widened format.
        replacement = surrogate.substr(
            position, when(from_end == 1, length(surrogate)).otherwise(1)
        )
        return when(char.rlike(r"\d") & (position > 0), replacement).otherwise(char)

    def match_case(char: Column, index: Column) -> Column:
        original = mention.substr(least(index + 1, length(mention)), lit(1))
        return when(original.rlike(r"\p{Lu}"), upper(char)).otherwise(char)

    def replace_code_char(char: Column, index: Column) -> Column:
        replacement = surrogate.substr(
            length(_normalise_code(left(mention, index + 1))), lit(1)
        )
        cased = when(mention.rlike("[a-z]"), replacement).otherwise(upper(replacement))
        return when(char.rlike(CODE_SEPARATOR), char).otherwise(cased)

    return (
        when(col("kind").isin(*DIGIT_KINDS), _map_characters(mention, replace_digit))
        .when(
            col("kind").isin(*CODE_KINDS), _map_characters(mention, replace_code_char)
        )
        .otherwise(_map_characters(surrogate, match_case))
    )


def _replace_mentions() -> Column:
    """Replace all mentions in ``text`` in a single pass, so that no surrogate is replaced again."""

    def replace_token(gap: Column, token: Column) -> Column:
        return concat_ws(
            "", gap, coalesce(col("shelves")[_map_bucket(token)][token], token)
        )

    tokens = regexp_extract_all("text", lit(entities.REPLACEABLE_PATTERN), 0)
    return array_join(
        zip_with(split("text", entities.REPLACEABLE_PATTERN), tokens, replace_token), ""
    )


def _map_bucket(mention: Column) -> Column:
    """Return the hash bucket for a mention.

    Spark map lookups are linear scans, so a document's replacements are bucketed into small maps.
    """
    return pmod(F.hash(mention), lit(N_MAP_BUCKETS))


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return array_join(transform(split(text, ""), func), "")


def _pick_character(alphabet: str, hash_value: Column) -> Column:
    return lit(alphabet).substr(
        pmod(hash_value, lit(len(alphabet))).cast("int") + 1, lit(1)
    )


def _normalise_code(text: Column) -> Column:
    return lower(regexp_replace(text, CODE_SEPARATOR, ""))


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, r"\D", "")
