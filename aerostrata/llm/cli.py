"""Apply one corpus operator to a Parquet table, and write its whole output to a new folder."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from aerostrata.llm import (
    bpe,
    line_quality,
    packing,
    pii,
    sharding,
    simhash,
    substring_dedup,
    token_store,
)
from aerostrata.llm.embedding_dedup import cluster_embeddings
from aerostrata.llm.tokenizing import DocumentEncoder
from aerostrata.llm.url_filter import Rule, classify_urls


def quality(documents: DataFrame, args: Namespace) -> None:
    """Keep the documents that are mostly content."""
    model = line_quality.fit_line_model(
        documents, documents.sparkSession.read.parquet(args.labels)
    )
    line_quality.drop_low_quality(
        documents, model, args.min_content_share
    ).write.parquet(args.output)


def near_copies(documents: DataFrame, args: Namespace) -> None:
    """Keep one document of each group of near copies."""
    simhash.drop_near_duplicates(
        documents, args.shingle_words, args.radius
    ).write.parquet(args.output)


def repeats(documents: DataFrame, args: Namespace) -> None:
    """Cut the passages that occurred before."""
    substring_dedup.remove_repeats(documents, args.min_bytes).write.parquet(args.output)


def redact(documents: DataFrame, args: Namespace) -> None:
    """Replace personal data by tags."""
    pii.redact_pii(documents, pii.fit_on_synthetic_examples(documents)).write.parquet(
        args.output
    )


def encode(documents: DataFrame, args: Namespace) -> None:
    """Encode the texts with a BPE vocabulary that marks word ends."""
    bpe.encode_texts(documents, args.tokenizer).write.parquet(args.output)


def pack(documents: DataFrame, args: Namespace) -> None:
    """Pack the documents' tokens into training sequences."""
    pieces = packing.tokenize_and_chunk(
        documents, DocumentEncoder(args.tokenizer, args.end_id), args.capacity
    )
    packing.assemble_sequences(
        packing.pack_best_fit(pieces, args.capacity)
    ).write.parquet(args.output)


def store(documents: DataFrame, args: Namespace) -> None:
    """Write the documents' tokens as bit-packed files."""
    token_store.write_token_store(
        documents, args.output, DocumentEncoder(args.tokenizer, args.end_id)
    )


def shard(rows: DataFrame, args: Namespace) -> None:
    """Write the rows into a subfolder for each shard."""
    sharding.write_shards(
        sharding.assign_shards(
            rows, sharding.generate_shard_names(args.shards), args.key
        ),
        args.output,
    )


def vectors(embeddings: DataFrame, args: Namespace) -> None:
    """Group the embeddings that are nearly equal, and mark one of each group as kept."""
    cluster_embeddings(embeddings, args.min_cosine).write.parquet(args.output)


def urls(pages: DataFrame, args: Namespace) -> None:
    """Mark each page as allowed or blocked."""
    rules = [
        Rule(verdict, *place)
        for verdict in ("allow", "block")
        for place in getattr(args, verdict)
    ]
    seeds = pages.sparkSession.read.parquet(args.seeds) if args.seeds else None
    classify_urls(pages, rules, seeds).write.parquet(args.output)


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    """The arguments of a command line. Their ``command`` takes the rows of their ``input``, and the arguments."""
    parser = argparse.ArgumentParser("python -m aerostrata.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable[[DataFrame, Namespace], None], **options: dict) -> None:
        own = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        own.add_argument("input", help="a Parquet table")
        own.add_argument("output", help="a folder that does not exist yet")
        own.set_defaults(command=command)
        for name, settings in options.items():
            own.add_argument(f"--{name.replace('_', '-')}", **settings)

    labels = {
        "required": True,
        "help": "a Parquet table of doc_id and quality, which is 0 for a bad document",
    }
    tokenizer = {
        "required": True,
        "type": _file_text,
        "help": "a JSON file of the tokenizers library",
    }
    end_id = {
        "required": True,
        "type": int,
        "help": "the id that follows each document",
    }
    places = {
        "nargs": "*",
        "type": _host_and_path,
        "default": [],
        "metavar": "HOST/PATH",
    }
    add(quality, labels=labels, min_content_share=_numeric_arg_options(0.5))
    add(
        near_copies,
        shingle_words=_numeric_arg_options(simhash.SHINGLE_WORDS),
        radius=_numeric_arg_options(simhash.RADIUS),
    )
    add(repeats, min_bytes=_numeric_arg_options(substring_dedup.MIN_BYTES))
    add(redact)
    add(encode, tokenizer=tokenizer)
    add(
        pack,
        tokenizer=tokenizer,
        end_id=end_id,
        capacity=_numeric_arg_options(packing.MAX_SEQUENCE_LENGTH),
    )
    add(store, tokenizer=tokenizer, end_id=end_id)
    add(
        shard,
        shards=_numeric_arg_options(256),
        key={"nargs": "+", "default": ["doc_id"], "help": "default: doc_id"},
    )
    add(vectors, min_cosine=_numeric_arg_options(0.9))
    add(
        urls,
        allow=places,
        block=places,
        seeds={"help": "a Parquet table of host and trusted"},
    )
    return parser.parse_args(argv)


def _numeric_arg_options(default: float) -> dict:
    return {"type": type(default), "default": default, "help": f"default: {default}"}


def _file_text(path: str) -> str:
    return Path(path).read_text(encoding="utf-8")


def _host_and_path(place: str) -> tuple[str, str]:
    host, _, path = place.partition("/")
    return host.lower(), f"/{path}"
