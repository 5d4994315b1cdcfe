"""Command-line jobs for the corpus operators. Each reads and writes a Parquet table, so jobs can be chained."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from understudy.cli.options import SEED, Commands, add_subcommands, option
from understudy.llm import (
    collision_search,
    jaccard,
    license_scan,
    lines,
    mixing,
    near_vectors,
    packing,
    quality,
)
from understudy.llm.repeats import remove_repeats
from understudy.llm.secret_scan import redacted
from understudy.llm.tokens import token_count
from understudy.session import build_session, repartition_if_small
from understudy.sources.files import HadoopFileSystem

TOKENIZER = option(
    "--tokenizer",
    "a file of the tokenizers library; by default the byte-level BPE in $TOKENIZER_DIR",
)

commands = Commands()


@commands.add()
def redact_secrets(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace credentials in each document with a placeholder for their type."""
    return docs.withColumn("text", redacted())


@commands.add()
def scan_licenses(docs: DataFrame, args: Namespace) -> DataFrame:
    """Annotate each document with the licenses it mentions and their locations."""
    return license_scan.scan_licenses(docs)


@commands.add(
    option(
        "--ratings",
        "a table (doc_id, grade) that rates some of the documents",
        required=True,
    ),
    option("--min-grade", "the lowest grade to keep", type=int, required=True),
    option(
        "--min-probability",
        "how sure the model must be of that grade or a better one",
        type=float,
        default=0.5,
    ),
)
def drop_low_grades(docs: DataFrame, args: Namespace) -> DataFrame:
    """Fit a quality model on the ratings and keep documents likely to meet the minimum grade."""
    model = quality.fit_quality_model(
        docs, docs.sparkSession.read.parquet(args.ratings)
    )
    return quality.drop_low_grades(docs, model, args.min_grade, args.min_probability)


@commands.add(option("--max-edits", "in words", type=int, default=1))
def remove_lines(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line."""
    return lines.remove_repeated_lines(docs, args.max_edits)


@commands.add(option("--min-bytes", type=int, default=400))
def remove_passages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add the spans of long duplicate passages and the bytes that remain after removing them."""
    return remove_repeats(docs, args.min_bytes)


@commands.add(
    option("--threshold", type=float, default=0.8),
    option("--shingle-words", type=int, default=5),
)
def drop_near_copies(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return jaccard.drop_near_duplicates(docs, args.threshold, args.shingle_words)


@commands.add(
    option(
        "--evenness",
        "from the natural shares (0) to equal ones (1)",
        type=float,
        default=mixing.Mixture.evenness,
    ),
    option(
        "--max-epochs",
        "how often a source may be repeated",
        type=float,
        default=mixing.Mixture.max_epochs,
    ),
    option(
        "--budget",
        "as a multiple of the corpus's tokens",
        type=float,
        default=mixing.Mixture.budget,
    ),
    SEED,
    TOKENIZER,
)
def mix(docs: DataFrame, args: Namespace) -> DataFrame:
    """Rebalance the sources, emitting one row each time a document is sampled."""
    mixture = mixing.Mixture(args.evenness, args.max_epochs, args.budget, args.seed)
    return mixing.mix_sources(
        docs, mixture, token_count(docs.sparkSession, tokenizer_file=args.tokenizer)
    )


@commands.add(
    option("--capacity", type=int, default=2048),
    option("--end-id", type=int, default=0),
    TOKENIZER,
)
def pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    chunks = packing.split_into_chunks(docs, args.capacity, args.end_id, args.tokenizer)
    return packing.assemble_sequences(packing.pack(chunks, args.capacity))


@commands.add(
    option("--cosine", type=float, default=0.93),
    option("--label", "compare only rows equal in this column"),
)
def group_vectors(rows: DataFrame, args: Namespace) -> DataFrame:
    """Annotate each embedding with its near-duplicate group."""
    return near_vectors.group_near_vectors(rows, args.cosine, args.label)


@commands.add(
    option("--queries", "a table (vec_id, embedding)", required=True),
    option("-k", type=int, default=20),
)
def find_neighbours(rows: DataFrame, args: Namespace) -> DataFrame:
    """Find the top-k embeddings by inner product for each query."""
    return collision_search.nearest_by_inner_product(
        rows.sparkSession.read.parquet(args.queries), rows, args.k
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m understudy.llm", description=__doc__)
    source = option(
        "source", "documents (doc_id, text, source) or embeddings (vec_id, embedding)"
    )
    add_subcommands(
        parser, commands, source, option("target", "a folder that does not exist yet")
    )
    args = parser.parse_args(argv)
    spark = build_session()
    if HadoopFileSystem(spark).exists(args.target):
        parser.error(f"{args.target} already exists")
    args.run(repartition_if_small(spark.read.parquet(args.source)), args).write.parquet(
        args.target
    )
