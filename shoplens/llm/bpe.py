"""Byte-level BPE tokenization: encode texts to token ids and decode them back.

The vocabulary is loaded from a ``tokenizers`` file, and the ids match that library's output with
no special tokens added. No shuffle is needed. Each task pre-tokenizes a batch of texts into
pieces, encodes each distinct piece once, and maps the results back to the texts.
"""

from __future__ import annotations

import json
import re
import struct
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache, lru_cache
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from shoplens.llm import arrays
from shoplens.llm.bpe_codec import BacktrackingEncoder, OffsetDecoder
from shoplens.llm.corpus import sanitize_text
from shoplens.llm.words import LETTER_PLANES_END, to_code_points
from shoplens.llm.workers import prepare_workers, release_memory, iter_slices_by_size
from shoplens.sources.filesystem import read_text

OTHER, LETTER, NUMBER, SPACE = range(4)
CHAR_CLASS_PATTERNS = {LETTER: r"\p{L}+", NUMBER: r"\p{N}+", SPACE: r"\s+"}

# English contraction suffixes, which are split into separate pieces.
CONTRACTION_PATTERN = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")

# Maximum total size of the pieces in each worker's LRU cache of encodings.
KNOWN_PIECE_BYTES = 6 << 20

# Chunk sizes for encoding and decoding within a task.
ENCODE_BYTES = 1 << 20
DECODE_IDS = 1 << 18

TOKEN_ID_BYTES = 4
MAX_CHARACTER_BYTES = 4


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's lookup tables, identified by the digest of its file."""

    digest: str
    tokens: dict[int, bytes] = field(compare=False)
    merges: list[tuple[int, int]] = field(compare=False)
    added: dict[bytes, int] = field(compare=False)
    classes: np.ndarray = field(compare=False)


class BatchCodec:
    """Encodes and decodes Arrow arrays within one worker."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._added = vocabulary.added
        self._classes = vocabulary.classes
        added_texts = {token: text for text, token in vocabulary.added.items()}
        self._encoder = BacktrackingEncoder(vocabulary.tokens, vocabulary.merges)
        self._decoder = OffsetDecoder(vocabulary.tokens | added_texts)
        self._known = self._encode_new(pa.array([], pa.binary()))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, offsets = arrays.flatten_bytes(texts)
        packed = bytearray()
        output_offsets = np.zeros_like(offsets)
        for boundaries in self._slices(data, offsets):
            release_memory()
            pieces = arrays.to_binary_array(data, boundaries).dictionary_encode()
            encoded = self._encode_distinct(pieces.dictionary).take(pieces.indices)
            ids, id_offsets = arrays.flatten_bytes(encoded)
            packed += ids.data
            output_offsets += id_offsets[np.searchsorted(boundaries[:-1], offsets)]
        return pa.ListArray.from_arrays(
            output_offsets // TOKEN_ID_BYTES, np.frombuffer(packed, "<i4")
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, offsets = arrays.flatten_lists(id_lists)
        content, output_offsets = bytearray(), np.zeros_like(offsets)
        for start in range(0, len(ids), DECODE_IDS):
            chunk = ids[start : start + DECODE_IDS]
            data, byte_offsets = self._decoder.decode(
                chunk, np.clip(offsets - start, 0, len(chunk))
            )
            content += data.data
            output_offsets += byte_offsets
        texts = (
            content[start:stop] for start, stop in pairwise(output_offsets.tolist())
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _slices(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield piece boundaries in chunks of bounded size, splitting within a text if needed.

        A boundary depends on nothing before the previous one, and needs a lookahead of at most two
        characters plus an added token. Boundaries near the end of a chunk are therefore deferred
        to the next chunk.
        """
        lookahead = 2 * MAX_CHARACTER_BYTES + max(map(len, self._added), default=0)
        start, chunk_size = 0, ENCODE_BYTES
        while start < len(data):
            stop = min(start + chunk_size, len(data))
            while stop < len(data) and data[stop] & 0xC0 == 0x80:
                stop += 1
            text_offsets = np.unique(np.clip(offsets, start, stop)) - start
            boundaries = start + self._piece_edges(data[start:stop], text_offsets)
            boundaries = (
                boundaries
                if stop == len(data)
                else boundaries[boundaries <= stop - lookahead]
            )
            if len(boundaries) > 1:
                yield boundaries
                start, chunk_size = boundaries[-1], ENCODE_BYTES
            else:
                chunk_size *= 2

    def _encode_distinct(self, pieces: pa.Array) -> pa.Array:
        """Return the packed ids of distinct pieces, moving them to the front of the LRU cache."""
        piece_indices = (
            pc.index_in(self._known["piece"], pieces).fill_null(-1).to_numpy()
        )
        is_hit = piece_indices >= 0
        miss_indices = np.delete(np.arange(len(pieces)), piece_indices[is_hit])
        new_entries = self._encode_new(pieces.take(miss_indices))
        recent_entries = pa.concat_batches([self._known.filter(is_hit), new_entries])
        self._known = self._known.filter(~is_hit)
        all_entries = pa.concat_batches([recent_entries, self._known])
        self._known = all_entries[
            next(iter_slices_by_size(all_entries["piece"], KNOWN_PIECE_BYTES), slice(0))
        ]
        return recent_entries["ids"].take(
            np.argsort(np.append(piece_indices[is_hit], miss_indices))
        )

    def _encode_new(self, pieces: pa.Array) -> pa.RecordBatch:
        packed = []
        for piece in pieces.to_numpy(zero_copy_only=False):
            ids = (
                [self._added[piece]]
                if piece in self._added
                else self._encoder.encode(piece)
            )
            packed.append(struct.pack(f"<{len(ids)}i", *ids))
        return pa.record_batch({"piece": pieces, "ids": pa.array(packed, pa.binary())})

    def _piece_edges(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Pre-tokenize the bytes and return the piece boundaries, which no token crosses.

        A piece is an added token, a contraction, or a run of letters, numbers, whitespace or other
        characters. The last character of a whitespace run is split off if anything follows it. If
        that character is a space, it becomes the prefix of the next piece.
        """
        content = data.tobytes()
        added_spans = self._added_spans(content, offsets)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[offsets] = is_hard_boundary[added_spans] = True

        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = to_code_points(content.decode())
        char_classes = self._classes.take(code_points)
        starts_piece = is_hard_boundary[char_offsets]
        last_spaces = np.flatnonzero(
            (char_classes[:-1] == SPACE) & (char_classes[1:] != SPACE)
        )
        last_spaces = last_spaces[~starts_piece[last_spaces + 1]]
        starts_piece |= arrays.run_start_mask(char_classes)
        starts_piece[last_spaces] = True
        starts_piece[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

        is_boundary = is_hard_boundary.copy()
        is_boundary[char_offsets[starts_piece]] = True
        for start, stop in map(re.Match.span, CONTRACTION_PATTERN.finditer(content)):
            if is_boundary[start] and not is_hard_boundary[start + 1 : stop].any():
                is_boundary[start + 1], is_boundary[stop] = False, True
        is_boundary[arrays.concat_ranges(added_spans[:, 0] + 1, added_spans[:, 1])] = (
            False
        )
        return np.flatnonzero(is_boundary)

    def _added_spans(self, content: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return the start and stop of every added token, such as end-of-text, within each text."""
        longest_first = sorted(self._added, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        text_bounds = zip(offsets[:-1].tolist(), offsets[1:].tolist())
        spans = [
            match.span()
            for bounds in text_bounds
            for match in pattern.finditer(content, *bounds)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)


class Tokenizer:
    """Column functions that encode and decode with the vocabulary in a tokenizer file.

    They work row by row, so row ids, duplicates, other columns and empty tables have no effect.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        prepare_workers(spark)
        self._vocabulary = spark.sparkContext.broadcast(
            parse_vocabulary(read_text(spark, path))
        )

    def encode(self, text: str) -> Column:
        """Encode a text column as token ids, without truncation; null or empty text gives []."""
        vocabulary = self._vocabulary

        @arrow_udf("array<int>")
        def bpe_encode(texts: pa.Array) -> pa.Array:
            return _get_worker_codec(vocabulary.value).encode(texts)

        return bpe_encode(sanitize_text(text))

    def decode(self, ids: str) -> Column:
        """Decode a column of token ids to text; a null array gives an empty string.

        Null and unknown ids are skipped, and invalid UTF-8 bytes become replacement characters.
        """
        vocabulary = self._vocabulary

        @arrow_udf("string")
        def bpe_decode(id_lists: pa.Array) -> pa.Array:
            return _get_worker_codec(vocabulary.value).decode(id_lists)

        return bpe_decode(ids)

    def round_trip(self, text: str, packed: bool = False) -> Column:
        """Encode and decode a text column in one UDF, giving a struct of ``ids`` and ``decoded``.

        ``packed`` ids are little-endian 32-bit integers in a binary value, as in a training file.
        """
        vocabulary = self._vocabulary

        @arrow_udf(f"ids {'binary' if packed else 'array<int>'}, decoded string")
        def bpe_round_trip(texts: pa.Array) -> pa.Array:
            codec = _get_worker_codec(vocabulary.value)
            id_lists = codec.encode(texts)
            decoded = codec.decode(id_lists)
            if packed:
                ids, offsets = arrays.flatten_lists(id_lists)
                id_lists = arrays.to_binary_array(
                    ids.astype("<u4", copy=False), TOKEN_ID_BYTES * offsets
                )
            return pa.StructArray.from_arrays([id_lists, decoded], ["ids", "decoded"])

        return bpe_round_trip(sanitize_text(text))


def parse_vocabulary(description: str) -> Vocabulary:
    """Parse the JSON of a byte-level BPE tokenizer, rejecting options that would change its ids."""
    config = json.loads(description)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token.get(flag)
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
    ids = model["vocab"]
    to_bytes = _printable_to_bytes()
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Vocabulary(
        digest=sha256(description.encode()).hexdigest(),
        tokens={
            token: text.translate(to_bytes).encode("latin-1")
            for text, token in ids.items()
        },
        merges=[(ids[left], ids[right]) for left, right in pairs],
        added={token["content"].encode(): token["id"] for token in added_tokens},
        classes=_build_char_class_table(),
    )


@lru_cache(maxsize=2)
def _get_worker_codec(vocabulary: Vocabulary) -> BatchCodec:
    """Return the worker's cached codec for a tokenizer file, reused across query broadcasts."""
    return BatchCodec(vocabulary)


def _printable_to_bytes() -> dict[int, int]:
    """Map a vocabulary file's escape characters (U+0100 and up) to space and unprintable bytes."""
    escaped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, 0x100))


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a character class table by code point, using the Unicode version of ``tokenizers``."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, LETTER_PLANES_END)]))
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, pattern in CHAR_CLASS_PATTERNS.items():
        for run, _ in Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(
            characters
        ):
            classes[to_code_points(run)] = char_class
    return classes
