"""Queries that run each operator on a full table in a data directory, with compact per-row output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placemill.llm.capture_index import index_captures
from placemill.llm.chat_layouts import normalize_turns, collect_messages
from placemill.llm.chat_template import extract_span_texts, parse_turns, render_chats
from placemill.llm.decontamination import mark_contaminated
from placemill.llm.jaccard_join import find_near_duplicate_groups
from placemill.llm.license_scan import scan_licenses
from placemill.llm.main_text import extract_main_text
from placemill.llm.manifest import verify_documents, write_manifest
from placemill.llm.mixing import assign_cyclic_weights, plan_mix
from placemill.llm.neighbours import find_nearest_neighbours
from placemill.llm.quality import evaluate_quality
from placemill.llm.rows import read_input
from placemill.llm.secret_scan import BASE_KINDS, KINDS, find_secrets
from placemill.llm.spelling import group_spellings, tokenize_words
from placemill.llm.toxicity import fit_toxicity, score_toxicity
from placemill.llm.warc import read_archives, write_archives
from placemill.sources.scratch import new_scratch_path


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and report its source container."""
    extracted = extract_main_text(read_input(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", "n_chars", "container", "by_consensus"
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one training text, with its loss spans."""
    chats = collect_messages(read_input(spark, data_dir, "conversations"))
    records = chats.select(
        "conv_id", F.to_variant_object(F.struct("messages")).alias("record")
    )
    return render_chats(normalize_turns(records)).select(
        "conv_id", "text", "loss_spans"
    )


def chat_digests(records: DataFrame) -> DataFrame:
    """Render (conv_id, record) rows, then hash the turns and loss text parsed from the output."""
    rendered = render_chats(normalize_turns(records))
    parsed = rendered.select(
        "conv_id",
        "layout",
        F.length("text").cast("long").alias("formatted_chars"),
        parse_turns(F.col("text")).alias("turns"),
        F.array_join(extract_span_texts(F.col("text"), F.col("loss_spans")), "").alias(
            "trained"
        ),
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
        "formatted_chars",
        "layout",
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and list the leaked items."""
    docs, benchmark = (
        read_input(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contaminated(docs, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(leaked_items)) AS n_items",
        "similarity",
        "array_join(leaked_items, ',') AS items",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by kind, and list their spans as `kind:start:end`.

    A span covers the full match, so an assignment's span starts at the credential name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_match_span(secret: Column) -> Column:
        rank = F.array_position(F.lit(list(KINDS)), secret["kind"]).alias("rank")
        other_fields = (secret[name].alias(name) for name in ("end", "kind"))
        return F.struct(secret["match_start"].alias("start"), rank, *other_fields)

    def format_spans(secrets: Column) -> Column:
        matches = F.sort_array(F.transform(secrets, to_match_span))
        spans = F.transform(
            matches, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return find_secrets(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.array_min("secrets.bits").alias("least_guess_bits"),
    )


def warc_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and build the capture index."""
    archive_dir = new_scratch_path(spark)
    write_archives(read_input(spark, data_dir, "pages"), archive_dir)
    return index_captures(read_archives(spark, archive_dir, with_payload=False)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_no",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its near-duplicate group."""
    return find_near_duplicate_groups(read_input(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and list the rules it fails."""
    return evaluate_quality(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions, and score their restrictiveness."""
    return scan_licenses(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        *(F.array_join(name, ",").alias(name) for name in ("base_labels", "labels")),
        "score",
        "expression",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with 20% of the labels held out, then score all documents."""
    docs, labels = (
        read_input(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = F.expr("crc32(string(doc_id)) % 5 = 0")
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    predicted = F.expr("int(score >= 0.5) AS predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix of 150% of the corpus word count, cycling source weights through 5, 2 and 1."""
    docs = read_input(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the documents to a more frequent spelling at edit distance 1."""
    return group_spellings(tokenize_words(read_input(spark, data_dir, "documents")))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's inclusion proof against the Merkle root of all documents."""
    docs = read_input(spark, data_dir, "documents")
    return verify_documents(docs, write_manifest(docs, new_scratch_path(spark)))


def neighbour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product of every 20th embedding, excluding itself."""
    embeddings = read_input(spark, data_dir, "embeddings")
    return find_nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"))
