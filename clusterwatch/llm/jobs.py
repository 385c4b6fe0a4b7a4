"""Ready-to-run training-data jobs; each takes ``(spark, data_dir)`` and returns one row per input row or piece.

The results are digests of what the operators give (counts, checksums, group
ids), small enough to compare between runs.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterwatch.llm import chat, decontamination, kneser_ney, language_id, mixing, near_vectors, packing, repeats, secret_scan, simhash, vector_codes, warc, word_runs
from clusterwatch.llm.storage import stored
from clusterwatch.session import new_run_dir
from clusterwatch.sources.tables import read_table


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Predicted language of every document; fold 1 is held out of the training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = language_id.fold("doc_id", folds) == 1
    prototypes = language_id.fit_prototypes(docs.where(~held_out))
    return language_id.identify(docs, prototypes).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def format_check(turns: DataFrame) -> DataFrame:
    """Counts and checksums of each conversation of ``turns``, read back from its formatted text."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for formatted, loss in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                read = chat.read_turns(formatted)
                learned = "".join(chat.unescape(formatted[span["start"]:span["end"]]) for span in loss)
                text = "".join(f"{role}\n{text}\n" for role, text in read)
                rows.append((len(read), hashlib.sha256(text.encode()).hexdigest(), len(learned),
                             hashlib.sha256(learned.encode()).hexdigest(), len(formatted)))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    found = chat.format_conversations(chat.as_replies(turns))
    return found.select("conv", "formatted", "loss").mapInArrow(
        digest, f"conv_id {found.schema['conv'].dataType.simpleString()}, n_turns long, turns_sha256 string, "
                "loss_chars long, loss_sha256 string, formatted_chars long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document piece in training sequences of 1024 tokens; the vocabulary is in TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.tokenize(read_table(spark, data_dir, "documents"), vocabulary)
    return packing.pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a checksum and the list of the secrets found in every document."""
    found = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    return found.select("doc_id", *map(count, kinds), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct links and near-duplicate group of every vector; the smallest id of a group is kept."""
    found = near_vectors.near_vectors(read_table(spark, data_dir, "embeddings"))
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document inside ten-word windows of the benchmark, and the items they come from."""
    found = decontamination.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    names = F.array_sort(F.transform(F.coalesce("items", F.array().cast("array<bigint>")), lambda item: item.cast("string")))
    hit = decontamination.words_hit(F.col("hits"))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size(names).cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload size, digest and record type of every page, read back from the archives that it is written to."""
    path = f"{new_run_dir(spark, 'archives')}/warc"
    warc.write_pages(read_table(spark, data_dir, "pages"), path)
    page = lambda name: F.regexp_extract(F.col("fields")[name], r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    records = stored(warc.read_records(spark, path).select(
        page("WARC-Record-ID").alias("page_id"), F.col("fields")["WARC-Type"].alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"), F.col("length").alias("payload_bytes"),
        F.col("digest").alias("payload_digest")), "archive_index")
    # A revisit has the payload of the response that it refers to.
    responses = records.where("record_type = 'response'")
    full = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(full, "refers_to")
    return responses.unionByName(revisits).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def language_model_scores(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Log probability of every document under a model of all folds but fold 1, beside that of a word-count model."""
    docs = read_table(spark, data_dir, "documents")
    held_out = language_id.fold("doc_id", folds) == 1
    model = kneser_ney.train(docs.where(~held_out))
    return kneser_ney.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in passages of 200 bytes or more found elsewhere too, and a checksum of the rest."""
    found = repeats.without_repeats(read_table(spark, data_dir, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, cut: n + cut["end"] - cut["start"])
    return found.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def repeated_word_report(docs: DataFrame) -> DataFrame:
    """Number of word runs in every document, its longest run, and checksums of all runs and of the words left without them."""
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    listed = F.transform("runs", lambda run: F.concat_ws(",", *[run[name].cast("string") for name in ("start", "length", "period")]))
    lines = F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), "")
    found = word_runs.collapse_runs(docs).withColumn("longest", longest)
    start, length, period = -F.col("longest.start"), F.col("longest.length"), -F.col("longest.period")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
                        period.alias("period"), F.floor(length * 1000 / period).alias("exponent_milli"),
                        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def vector_codes_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error of its whole label and a checksum of the codebooks."""
    vectors = read_table(spark, data_dir, "embeddings")
    blocks = vector_codes.sorted_blocks(vectors, ["vec_id", "label"])
    books = vector_codes.fit_codebooks(vectors, blocks)
    codes = stored(vector_codes.encode(blocks, books), "vector_codes")
    labels = codes.groupBy(F.col("label").alias("group")).agg(F.sum("error").alias("label_error"))
    checksum = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("group"))).select(
        "vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document are in the passages of a mix of the sources, beside its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    placed = mixing.lay_out(docs)
    targets = stored(mixing.source_targets(placed), "targets")
    mix = mixing.fill_places(mixing.draw_places(targets), placed, docs)
    # Documents with words have a start of their own in their source.
    words = F.regexp_count("passage", F.lit(mixing.WORD)).cast("long")
    taken = mix.groupBy(F.col("source").alias("of"), F.col("start").alias("at")).agg(F.sum(words).alias("taken"))
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("start") == F.col("at")) & (F.col("size") > 0)
    found = placed.join(taken, same, "left").drop("of").join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    return found.select("kept.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
