"""Positional inverted index and phrase search over a corpus.

The index is partitioned by document, and each file is sorted by term. Building it requires no
shuffle, and the posting list of a frequent term is distributed across all files.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from swapflow.llm.documents import document_key, text
from swapflow.operators.lookup import Dimension
from swapflow.storage.scratch import materialize

# Words are delimited by ASCII control characters, spaces and punctuation. These are listed
# individually so that Java uses a lookup table, which is several times faster than range checks.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
INDEXED_WORD_PATTERN = f"[^{_SEPARATORS}]+"

_POSTINGS_SCHEMA = "term bigint, doc_id bigint, text_hash bigint, position int"
_CANDIDATE_COLUMNS = ["phrase", "length", "doc", "start"]


def terms(text_col: Column) -> Column:
    """Tokenize a text column into an array of hashed terms."""
    return transform(
        regexp_extract_all(text_col, lit(INDEXED_WORD_PATTERN), 0), _term_hash
    )


def _term_hash(word: Column) -> Column:
    """Hash an ASCII-lowercased word to 64 bits. Most words can skip the slow `translate` call."""
    lowercased = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return xxhash64(when(word.rlike("[A-Z]"), lowercased).otherwise(word))


@dataclass(frozen=True)
class PhraseIndex:
    """An inverted index whose `postings` hold each `term`, its `doc` and zero-based `position`."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "PhraseIndex":
        """Index every word of `docs` and write the postings to the new directory `path`."""
        words = posexplode(regexp_extract_all(text(), lit(INDEXED_WORD_PATTERN), 0))
        postings = (
            docs.select(document_key(), "text")
            .select("doc.*", "text")
            .select("doc_id", "text_hash", words.alias("position", "word"))
            .select(
                _term_hash(col("word")).alias("term"), "doc_id", "text_hash", "position"
            )
        )
        postings.sortWithinPartitions("term").write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        """Load an existing index from `path`."""
        postings = spark.read.schema(_POSTINGS_SCHEMA).parquet(path)
        return cls(
            postings.select(
                "term", struct("doc_id", "text_hash").alias("doc"), "position"
            )
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of `phrases`, each with a unique `phrase` and an array of `terms`.

        Each result row has the `phrase`, its `length`, the `doc`, the `start` position implied by
        its rarest term, and the maximum `distance` of any term from its expected position. The
        distance is 0 for an exact match and at most `slop`. A phrase without terms never matches.

        Candidates come from the rarest term's postings. The second-rarest term prunes nearly all
        false positives, so the long posting lists are only needed for the remaining documents.
        """
        ranked = self._by_rarity(phrases)
        rarest_terms = Dimension(ranked.where("rank = 1"), "term")
        start = (col("position") - col("offset")).alias("start")
        candidates = rarest_terms.attach_to(self.postings, "inner").select(
            "phrase", "length", "doc", start, lit(0).alias("distance")
        )
        pair_matches = self._intersected(
            materialize(candidates), ranked.where("rank = 2"), slop
        )
        candidate_hashes = Dimension(
            pair_matches.select("doc.text_hash").distinct(), "text_hash"
        )
        keyed_postings = self.postings.select("*", "doc.text_hash")
        pruned_index = PhraseIndex(
            candidate_hashes.attach_to(keyed_postings, "left_semi").drop("text_hash")
        )
        return pruned_index._intersected(pair_matches, ranked.where("rank > 2"), slop)

    def _postings_of(self, query_terms: DataFrame) -> DataFrame:
        term_lookup = Dimension(query_terms.select("term").distinct(), "term")
        return term_lookup.attach_to(self.postings, "left_semi")

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Return one row per phrase and `offset`, with the term's `rank` by ascending frequency."""
        exploded_terms = posexplode("terms").alias("offset", "term")
        query_terms = phrases.select(
            "phrase", size("terms").alias("length"), exploded_terms
        )
        frequencies = Dimension(
            self._postings_of(query_terms).groupBy("term").count(), "term"
        )
        rank_window = Window.partitionBy("phrase").orderBy(
            asc_nulls_first("count"), "offset"
        )
        ranked = frequencies.attach_to(query_terms).withColumn(
            "rank", row_number().over(rank_window)
        )
        return materialize(ranked.drop("count"))

    def _intersected(
        self, candidates: DataFrame, required_terms: DataFrame, slop: int
    ) -> DataFrame:
        """Keep candidates with all `required_terms` within `slop` of their expected positions.

        The join key includes a position bucket, so a word repeated throughout a long text does not
        become a hot key.
        """
        bucket_width = 16 * (slop + 1)
        terms_by_phrase = required_terms.groupBy("phrase").agg(
            collect_list(struct("offset", "term")).alias("needs")
        )
        with_terms = Dimension(terms_by_phrase, "phrase").attach_to(candidates)
        expected_pos = col("start") + col("offset")
        buckets = sequence(
            floor((expected_pos - slop) / bucket_width),
            floor((expected_pos + slop) / bucket_width),
        )
        expected_terms = with_terms.select(
            *_CANDIDATE_COLUMNS,
            "distance",
            size("needs").alias("needed"),
            inline("needs"),
        ).withColumn("stretch", explode(buckets))
        postings = self._postings_of(required_terms).withColumn(
            "stretch", floor(col("position") / bucket_width)
        )

        join_keys = ["doc", "term", "stretch"]
        distance = F.abs(col("position") - expected_pos)
        matches = (
            expected_terms.join(postings.repartition(*join_keys).distinct(), join_keys)
            .where(distance <= slop)
            .groupBy(*_CANDIDATE_COLUMNS, "needed", "offset")
            .agg(F.min(greatest(distance, "distance")).alias("distance"))
            .groupBy(*_CANDIDATE_COLUMNS, "needed")
            .agg(F.max("distance").alias("distance"), count("*").alias("found"))
            .where("found = needed")
        )
        already_matched = (
            with_terms.where(col("needs").isNull())
            .select(*_CANDIDATE_COLUMNS, "distance")
            .distinct()
        )
        return materialize(
            already_matched.union(matches.select(*already_matched.columns))
        )
