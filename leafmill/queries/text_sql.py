"""DuckDB text and vector expressions shared by the other ``*_sql`` modules."""

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def clean_text(text: str) -> str:
    normalized = rf"regexp_replace({text}, '{WHITESPACE_PATTERN}+\n', chr(10), 'g')"
    return f"nullif({strip_whitespace(normalized)}, '')"


def strip_dbfs_prefix(path: str) -> str:
    return f"regexp_replace({path}, '^dbfs:(//)?', '')"


def words(text: str) -> str:
    return rf"list_transform(regexp_extract_all({text}, '[\p{{L}}\p{{N}}]+'), lambda word: lower(word))"


def hashed_word_counts(text: str, num_features: int) -> str:
    """Build an expression for signed, feature-hashed word counts as a list of doubles."""
    signed_buckets = (
        f"list_transform({words(text)}, lambda word: "
        f"(('0x' || md5(word)[1:8])::BIGINT % {num_features} + 1) * CASE WHEN md5(word)[9] < '8' THEN 1 ELSE -1 END)"
    )
    count = "coalesce(list_sum(list_transform(slots, lambda slot: (slot = place)::INT - (slot = -place)::INT)), 0)"
    counts = (
        f"list_transform(range(1, {num_features + 1}), lambda place: {count}::DOUBLE)"
    )
    return f"list_transform([{signed_buckets}], lambda slots: {counts})[1]"


def embed_text(text: str, num_features: int = 64) -> str:
    unit_vector = "list_transform(counts, lambda n: (n / greatest(sqrt(list_dot_product(counts, counts)), 1))::FLOAT)"
    return f"list_transform([{hashed_word_counts(text, num_features)}], lambda counts: {unit_vector})[1]"


def is_well_formed_vector(vector: str) -> str:
    return f"coalesce(len({vector}) = 64 AND len(list_filter({vector}, lambda x: isfinite(x))) = 64, false)"


def is_usable_vector(vector: str) -> str:
    return f"({is_well_formed_vector(vector)} AND len(list_filter({vector}, lambda x: x <> 0)) > 0)"


def cosine_similarity(left: str, right: str) -> str:
    return f"round(list_cosine_similarity({left}::DOUBLE[], {right}::DOUBLE[]), 6)"
