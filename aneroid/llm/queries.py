"""Predefined corpus queries that take ``(spark, data_dir)``, some with a reference SQL query.

The reference queries run on DuckDB and cover the columns expressible in SQL. Tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aneroid.llm import chat, language, lexical_search, mixing, token_store
from aneroid.llm.decontamination import find_overlaps
from aneroid.llm.embedding_dedup import link_embeddings
from aneroid.llm.jaccard_join import jaccard_join
from aneroid.llm.kneser_ney import train_language_model
from aneroid.llm.licence_texts import STANDARD_TEMPLATES
from aneroid.llm.licences import scan_licences
from aneroid.llm.prefix_trie import PrefixTrie
from aneroid.llm.shingles import Similarity
from aneroid.llm.tasks import prefer_small_batches
from aneroid.llm.tokenizing import Vocabulary
from aneroid.llm.vector_search import PivotIndex, quantise
from aneroid.sources.inputs import get_table_path
from aneroid.sources.scratch import create_scratch_folder

# Weights assigned cyclically to the sources, sorted by code point.
SOURCE_WEIGHTS = (5, 2, 1)

# The end-of-document token id in a token store.
END_ID = 1

# The licence phrases whose match positions are reported individually.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")

_LOWERED_SQL = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_WORDS_SQL = rf"regexp_extract_all({_LOWERED_SQL}, '[^\x20\x09-\x0D]+')"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``table`` from ``data_dir`` and default the session to small Arrow batches."""
    prefer_small_batches(spark)
    return spark.read.parquet(get_table_path(data_dir, table))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a passage from a benchmark item, with the match positions."""
    overlaps = find_overlaps(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return overlaps.drop("text_hash")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and connected component at 3-word shingle Jaccard >= 0.9."""
    joined = jaccard_join(
        load(spark, data_dir, "documents"), Similarity(3, 0.9), count_links=False
    )
    return joined.drop("n_links", "n_rows")


SIMILAR_DOCUMENTS_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([array_to_string(w[i:i + 2], ' ')
        FOR i IN range(1, greatest(len(w) - 2, sign(len(w))) + 1)]) AS shingles
    FROM (SELECT doc_id, {_WORDS_SQL} AS w FROM documents)),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    WHERE a.doc_id <> b.doc_id GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON reach.other = links.doc_id)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(other) FROM reach WHERE reach.doc_id = sets.doc_id) AS component_id,
    if(n_shingles = 0, doc_id, min(doc_id) OVER (PARTITION BY list_sort(shingles))) AS class_id
FROM sets
"""


def standard_mix(documents: DataFrame) -> mixing.Mix:
    """Build a mix the size of ``documents`` using ``SOURCE_WEIGHTS``, capped at three epochs."""
    doc_sizes = mixing.compute_document_sizes(documents)
    return mixing.mix_sources(
        doc_sizes, mixing.cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    sampled = standard_mix(load(spark, data_dir, "documents")).taken()
    return sampled.select("doc_id", "size", "source_size", "target", "taken", "source")


def store_and_verify(documents: DataFrame) -> DataFrame:
    """Write a token store in the session's scratch space, and read each document back from it."""
    spark = documents.sparkSession
    folder = create_scratch_folder(spark, "tokens")
    vocabulary = Vocabulary.load(spark)
    store = token_store.write_token_store(documents, folder, vocabulary, END_ID)
    return token_store.read_back_checksums(store, documents)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location, length and checksum of each document's token ids in a token store."""
    return store_and_verify(load(spark, data_dir, "documents")).drop("copy")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page using a text model trained on the documents."""
    model = language.train_text_model(load(spark, data_dir, "documents"))
    evidence = language.extract_page_evidence(load(spark, data_dir, "pages"))
    return language.identify_languages(evidence, model).withColumnRenamed(
        "key", "page_id"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for each ``vec_id`` divisible by 50."""
    vectors = quantise(load(spark, data_dir, "embeddings"))
    return PivotIndex.build(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output."""
    examples = chat.format_conversations(conversations)
    parsed = examples.withColumns(
        {
            "turns": chat.parse(F.col("text")),
            "trained": chat.extract_loss_text(F.col("segments")),
        }
    )
    lines = F.expr(
        r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "valid",
        "first_violation",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on six sevenths of them."""
    documents = load(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = F.expr("crc32(string(doc_id)) % 7 <=> 2")
    model = train_language_model(
        documents.filter(~is_held_out), create_scratch_folder(spark, "ngrams")
    )
    return model.score(documents).select(
        *["doc_id", is_held_out.alias("held_out"), "n_tokens", "n_known"],
        F.lit(model.manifest["n_tokens"]).cast("long").alias("train_tokens"),
        *["base_score", "score", "perplexity"],
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences named or quoted in each document, and the base phrase positions."""
    base_ids = [
        i
        for i, template in enumerate(STANDARD_TEMPLATES)
        if template.text in BASE_PHRASES
    ]
    scanned = scan_licences(load(spark, data_dir, "documents"))
    base_findings = F.filter(
        "findings", lambda finding: finding["template"].isin(base_ids)
    )

    def format_labels(findings_col: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(f"{findings_col}.label")), ","
        )

    return scanned.withColumn("base", base_findings).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("findings").alias("labels"),
        F.coalesce(F.array_max("findings.coverage"), F.lit(0.0)).alias("score"),
    )


BASE_PHRASE_PLACES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents),
places AS (
    SELECT doc_id, len(w) AS n_words, [place FOR place IN [{{'start': i - 1, 'label': CASE
        WHEN w[i:i + 3] = ['under', 'the', 'mit', 'license'] THEN 'mit'
        WHEN w[i:i + 3] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
        WHEN w[i:i + 2] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END}}
        FOR i IN range(1, len(w) + 1) IF w[i] IN ('under', 'apache', 'cc')]
        IF place.label IS NOT NULL] AS found
    FROM texts)
SELECT doc_id, n_words, len(found) AS n_base, found[1].start AS first_word,
    found[-1].start AS last_word,
    coalesce(array_to_string(list_sort(list_distinct([p.label FOR p IN found])), ','), '')
        AS base_labels
FROM places
"""


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Return each trie node, keyed by minimum ``conv_id`` and depth, with its end list digest."""
    return trie.with_end_digests().drop("node", "parent")


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, component and dedup keep flag at cosine similarity 0.9."""
    linked = link_embeddings(load(spark, data_dir, "embeddings"))
    return linked.selectExpr(
        "vec_id", "n_links", "component_id", "vec_id = component_id AS kept"
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by lexical search score for each benchmark item."""
    items = load(spark, data_dir, "benchmark")
    return lexical_search.search(load(spark, data_dir, "documents"), items, k=50)


_TERMS_SQL = rf"regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

RANKED_DOCUMENTS_SQL = f"""
WITH postings AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest({_TERMS_SQL}) AS term FROM documents) GROUP BY ALL),
norms AS (
    SELECT doc_id, 50 + 50 * sum(tf) * count(*) OVER () // sum(sum(tf)) OVER () AS m
    FROM postings GROUP BY doc_id),
weights AS (
    SELECT term,
        floor(1000 * ln((2 * (SELECT count(*) FROM norms) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings GROUP BY term),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, unnest({_TERMS_SQL}) AS term FROM benchmark)
    JOIN postings USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL HAVING score > 0)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores QUALIFY rank <= 50
"""
