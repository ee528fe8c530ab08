"""License scanning: MinHash LSH over sliding windows finds candidate templates, and exact containment verifies them.

A notice is a tiny fraction of a document, so their MinHash signatures would rarely match. Each document is therefore
split into short overlapping windows, and each template into chunks small enough to always fit in one window. Only
built-in functions are used. Windows and shingles are generated and looked up map-side, so text is never shuffled.
"""

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leafmill.llm.columns import (
    expand_struct,
    select_id_and_text,
    indices,
    let,
    literal_table,
)
from leafmill.llm.license_templates import TEMPLATES, LicenseTemplate
from leafmill.operators.skew import fits_broadcast, lookup_join
from leafmill.sources.staging import MeasuredDataFrame, materialize, measure

_WORD_PATTERN = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class ScanSettings:
    """License scan settings: window sizes, containment threshold and false negative probability.

    ``window`` and ``overlap`` are measured in shingles of ``shingle_words`` words. The defaults support notices as
    short as one shingle. If all templates are long, wider windows and more ``band_rows`` produce fewer false positive
    candidates.
    """

    shingle_words: int = 3
    window: int = 8
    overlap: int = 2
    band_rows: int = 1
    min_containment: float = 0.8
    miss_probability: float = 1e-4

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.band_rows) < 1
            or not 0 <= self.overlap < self.window
        ):
            raise ValueError(
                "Shingles and bands need a positive size, and the overlap must be less than the window."
            )
        if not (0 < self.min_containment <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "min_containment and miss_probability must lie between 0 and 1."
            )

    @property
    def piece(self) -> int:
        """Template chunk size: the longest run of shingles guaranteed to fall within a single window."""
        return self.overlap + 1

    def least_similarity(self, template_shingles: int) -> float:
        """Return the minimum Jaccard similarity between a window and a chunk that meets ``min_containment`` in it."""
        chunk_size = min(self.piece, template_shingles)
        n_shared = math.ceil(round(self.min_containment * chunk_size, 9))
        return n_shared / (self.window + chunk_size - n_shared)

    def bands(self, template_shingles: int) -> int:
        """Return the number of LSH bands needed to stay within ``miss_probability`` at the minimum similarity."""
        band_collision_prob = self.least_similarity(template_shingles) ** self.band_rows
        return (
            1
            if band_collision_prob == 1
            else math.ceil(
                math.log(self.miss_probability) / math.log1p(-band_collision_prob)
            )
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return ``doc_id, license, containment, first_word`` for each license detected in a document.

    Words are lowercased runs of letters and digits. ``containment`` is the exact fraction of the template's distinct
    shingles found in the document, and ``first_word`` is the zero-based word offset of the first matching shingle.
    Within a family, only the licenses with the highest containment are reported, including ties.

    Text is never truncated. Null or empty text, texts and templates shorter than one shingle, and rows with a null id
    produce no output. Rows with the same id are reported once, using their best match. Other columns are ignored.
    """
    template_rows = [
        {"template": template_id, **template._asdict()}
        for template_id, template in enumerate(templates)
    ]
    templates_df = literal_table(
        docs.sparkSession,
        template_rows,
        "template int, license string, family string, text string",
    )
    catalog = measure(
        templates_df.withColumn(
            "wanted", F.array_distinct(_shingles(F.col("text"), settings))
        ).filter(F.size("wanted") > 0)
    )
    texts = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    candidates = measure(find_candidate_templates(texts, catalog.rows, settings))

    template_sizes = catalog.rows.select(
        "template", "license", "family", F.size("wanted").alias("n_wanted")
    )
    shared_counts = _count_shared_shingles(texts, candidates, catalog.rows, settings)
    counts_with_sizes = lookup_join(
        shared_counts,
        catalog._replace(rows=template_sizes),
        ["template"],
        spread_by=["doc_id"],
    )
    scored = counts_with_sizes.withColumn(
        "containment", F.col("n_shared") / F.col("n_wanted")
    )
    return (
        scored.filter(F.col("containment") >= settings.min_containment)
        .withColumn(
            "place",
            F.rank().over(
                Window.partitionBy("doc_id", "family").orderBy(F.desc("containment"))
            ),
        )
        .filter(F.col("place") == 1)
        .groupBy("doc_id", "family", "license", "containment")
        .agg(F.min("first_word").alias("first_word"))
        .drop("family")
    )


def find_candidate_templates(
    texts: DataFrame, catalog: DataFrame, settings: ScanSettings
) -> DataFrame:
    """Return the ``doc_id, template`` pairs where a document window and a template share an LSH band key.

    ``catalog`` must have the columns ``template, text``.
    """
    n_shingles = F.col("n_shingles")
    start = F.col("start")
    templates = _with_words(catalog, "template", settings).filter(n_shingles > 0)
    chunk_sizes = (
        templates.select(F.least(n_shingles, F.lit(settings.piece)))
        .distinct()
        .collect()
    )
    n_bands = max((settings.bands(size) for (size,) in chunk_sizes), default=1)

    # Start a chunk at every shingle, so whichever part of the template appears in a document is indexed.
    starts = indices(F.greatest(n_shingles - settings.piece + 1, F.lit(1)))
    chunks = templates.withColumn("start", F.explode(starts)).withColumn(
        "end", F.least(start + settings.piece, n_shingles)
    )
    band_index = (
        _band_keys(chunks, "template", n_bands, settings)
        .groupBy("key")
        .agg(F.collect_set("template").alias("found"))
    )

    windows = (
        _with_words(texts, "doc_id", settings)
        .withColumn(
            "start", F.explode(indices(n_shingles, settings.window - settings.overlap))
        )
        .withColumn("end", F.least(start + settings.window, n_shingles))
    )
    collisions = lookup_join(
        _band_keys(windows, "doc_id", n_bands, settings),
        band_index,
        ["key"],
        spread_by=["doc_id"],
    )
    return collisions.select("doc_id", F.explode("found").alias("template")).distinct()


def _count_shared_shingles(
    texts: DataFrame,
    candidates: MeasuredDataFrame,
    catalog: DataFrame,
    settings: ScanSettings,
) -> DataFrame:
    """Count the template shingles in each candidate text and return ``doc_id, template, n_shared, first_word``.

    Each text is reduced map-side to the few shingles that occur in a template, and only those are shuffled for the
    candidate join. If the candidates are small enough to broadcast, other texts are filtered out before tokenization.
    """
    if fits_broadcast(candidates):
        texts = texts.join(
            F.broadcast(candidates.rows.select("doc_id")), "doc_id", "left_semi"
        )
    # The hash distinguishes different texts with the same id.
    tokenized = F.struct(
        F.xxhash64("text").alias("version"), _tokenize(F.col("text")).alias("words")
    )
    shingle = F.concat_ws(
        " ",
        *(
            F.get("words", F.col("at") + word_idx)
            for word_idx in range(settings.shingle_words)
        ),
    )
    doc_shingles = (
        texts.select("doc_id", expand_struct(tokenized))
        .withColumn(
            "at", F.explode(indices(F.size("words") - settings.shingle_words + 1))
        )
        .select("doc_id", "version", "at", shingle.alias("shingle"))
    )
    template_shingles = catalog.select(
        "template", F.posexplode("wanted").alias("number", "shingle")
    )
    matches = lookup_join(
        doc_shingles, template_shingles, ["shingle"], spread_by=["doc_id", "at"]
    )
    first_matches = materialize(
        matches.groupBy("doc_id", "version", "template", "number").agg(
            F.min("at").alias("at")
        )
    )
    return (
        lookup_join(
            first_matches,
            candidates,
            ["doc_id", "template"],
            "left_semi",
            spread_by=["version"],
        )
        .groupBy("doc_id", "version", "template")
        .agg(F.count("*").alias("n_shared"), F.min("at").alias("first_word"))
        .drop("version")
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def _with_words(texts: DataFrame, key: str, settings: ScanSettings) -> DataFrame:
    tokenized = texts.select(key, _tokenize(F.col("text")).alias("words"))
    return tokenized.withColumn(
        "n_shingles", F.size("words") - settings.shingle_words + 1
    )


def _shingles(text: Column, settings: ScanSettings) -> Column:
    size = settings.shingle_words

    def build_shingles(words: Column) -> Column:
        return F.transform(
            indices(F.size(words) - size + 1),
            lambda i: F.concat_ws(" ", F.slice(words, i + 1, size)),
        )

    return let(_tokenize(text), build_shingles)


def _band_keys(
    spans: DataFrame, key: str, n_bands: int, settings: ScanSettings
) -> DataFrame:
    """Compute one LSH key per band for the shingles in ``[start, end)``.

    Bands are emitted as rows rather than columns to keep the generated loop small enough for the JVM to compile.
    """

    def hash_shingle(offset: int) -> Column:
        # Pad short spans by repeating the last shingle, which does not change the MinHash.
        position = F.least(F.col("start") + offset, F.col("end") - 1)
        return F.xxhash64(
            *(
                F.get("words", position + word_idx)
                for word_idx in range(settings.shingle_words)
            )
        )

    def compute_minhash(band_row: int) -> Column:
        permuted = [
            F.xxhash64(F.col(name).bitwiseXOR(F.col("salt") + band_row))
            for name in hash_cols
        ]
        return F.least(*permuted) if len(permuted) > 1 else permuted[0]

    hash_cols = [f"shingle_{offset}" for offset in range(settings.window)]
    hashes = F.struct(
        *(hash_shingle(offset).alias(name) for offset, name in enumerate(hash_cols))
    )
    salts = random.Random(0).sample(range(1 << 62), n_bands)
    salted = spans.select(key, expand_struct(hashes)).withColumn(
        "salt", F.explode(F.lit(salts))
    )
    band_key = reduce(
        lambda acc, minhash: acc.bitwiseXOR(minhash),
        map(compute_minhash, range(settings.band_rows)),
    )
    return salted.select(key, band_key.alias("key"))
