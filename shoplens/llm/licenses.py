"""Shuffle-free detection of license names and license texts, including reworded ones.

Each document's words are streamed through a suffix automaton built from all templates, giving the
longest template match ending at each word. Long matches that appear in the same order in the
document and a template are chained. A chain that covers enough of its template becomes a finding.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, lru_cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from shoplens.llm.corpus import text_bytes
from shoplens.llm.license_texts import (
    NOTICES,
    PHRASES,
    LabeledTexts,
    license_names,
    whole_licenses,
)
from shoplens.llm.suffix_automaton import SuffixAutomaton
from shoplens.llm.workers import Batches, Columns, map_batches

# Shorter matches tend to be chance sequences of common words.
MIN_MATCH_WORDS = 3

# Maximum gap between chained matches, to allow for insertions such as a copyright holder and year.
MAX_GAP_WORDS = 20

# Minimum matched words, and matched fraction of the span, to report an excerpt of a long license.
EXCERPT_WORDS, EXCERPT_DENSITY = 200, 0.9

# A name of this many words scores 0.25. Names always score below 0.5, the minimum for a text match.
TYPICAL_NAME_WORDS = 4

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_WORD_TRANSLATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()

# Matches the no-break space and the spaces, dashes and quotation marks from U+2000 to U+203F.
_TYPOGRAPHY_PATTERN = re.compile(rb"\xc2\xa0|\xe2\x80[\x80-\xbf]")

FINDINGS_TYPE = "array<struct<label: string, start: long, stop: long, covered: long, coverage: double>>"

MatchingStatistics = Sequence[tuple[int, int, int]]


class Finding(NamedTuple):
    """A matched word range, with its matched word count and the fraction of the template covered."""

    label: str
    start: int
    stop: int
    covered: int
    coverage: float


class ScanResult(NamedTuple):
    """License scan results for one document."""

    n_words: int
    phrases: list[Finding]
    texts: list[Finding]
    mentions: list[Finding]
    best_label: str | None
    score: float


class MatchChain(NamedTuple):
    """A sequence of matches that appear in the same order in a document and a template."""

    covered: int
    start: int
    stop: int
    template_stop: int


def scan_licenses(
    docs: DataFrame,
    phrases: LabeledTexts = PHRASES,
    names: LabeledTexts | None = None,
    templates: LabeledTexts | None = None,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, three arrays of findings, ``best_label`` and ``score`` per row.

    ``phrases`` lists every occurrence of the given phrases. ``texts`` lists matches that cover at
    least ``min_coverage`` of a template (by default, a full license or its standard notice) or are
    a long excerpt of one. ``mentions`` lists ``names`` found outside those matches, since licenses
    reference each other. Overlapping findings are ranked by covered words times coverage, with
    ties broken by position and then label, so an excerpt that appears verbatim in two licenses is
    attributed to the shorter one.

    ``best_label`` comes from the top-ranked text match, falling back to mentions and then phrases.
    Text matches score 0.5 to 1 depending on coverage; the others score below 0.5 depending on
    length.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0, with A-Z
    lowercased. For text matches and mentions, typographic spaces, dashes and quotes are also
    delimiters. Null and empty documents get no findings, a null label and score 0. Long documents
    are not truncated. Rows are processed independently regardless of id, and other columns are
    ignored. Empty input returns no rows.
    """
    names = license_names() if names is None else names
    templates = whole_licenses() + NOTICES if templates is None else templates
    settings = (tuple(phrases), tuple(names), tuple(templates), min_coverage)
    findings_ddl = ", ".join(
        f"{name} {FINDINGS_TYPE}" for name in ("phrases", "texts", "mentions")
    )
    return map_batches(
        docs.select("doc_id", text_bytes().alias("text")),
        partial(_scan_batches, settings=settings),
        f"doc_id long, n_words long, {findings_ddl}, best_label string, score double",
    )


def tokenize_license_text(text: bytes) -> list[bytes]:
    """Split UTF-8 text into lowercased words."""
    return text.translate(_WORD_TRANSLATION_TABLE).split()


class LicenseScanner:
    """Matches phrases, names and templates, indexed in that order, with one suffix automaton."""

    def __init__(
        self,
        phrases: LabeledTexts,
        names: LabeledTexts,
        templates: LabeledTexts,
        min_coverage: float,
    ) -> None:
        entries = (*phrases, *names, *templates)
        tokenized_entries = [
            tokenize_license_text(text.encode()) for _, text in entries
        ]
        self.automaton = SuffixAutomaton(tokenized_entries)
        self._anchors = cache(partial(self.automaton.anchors, at_least=MIN_MATCH_WORDS))
        self.labels = [label for label, _ in entries]
        self.sizes = [len(words) for words in tokenized_entries]
        self.phrases = range(len(phrases))
        self.names = range(len(phrases), len(phrases) + len(names))
        self.shortest = min([MIN_MATCH_WORDS, *self.sizes])
        self.min_coverage = min_coverage
        required_word_counts = (
            min_coverage * size for size in self.sizes[self.names.stop :]
        )
        self.min_span = int(min([EXCERPT_WORDS, *required_word_counts]))

    def scan(self, text: bytes) -> ScanResult:
        """Scan UTF-8 text for license phrases, texts and mentions."""
        words = normalized_words = tokenize_license_text(text)
        match_stats = self._statistics(words)
        phrases = self._whole_matches(match_stats, self.phrases)
        if _TYPOGRAPHY_PATTERN.search(text):
            normalized_words = tokenize_license_text(
                _TYPOGRAPHY_PATTERN.sub(b" ", text)
            )
            match_stats = self._statistics(normalized_words)
        used_mask = bytearray(len(normalized_words))
        texts = _select_non_overlapping(self._covered_templates(match_stats), used_mask)
        mentions = _select_non_overlapping(
            self._whole_matches(match_stats, self.names), used_mask
        )
        best = min(
            texts or mentions or phrases,
            key=_finding_sort_key,
            default=Finding(None, 0, 0, 0, 0),
        )
        score = (
            1 + best.coverage
            if texts
            else best.covered / (best.covered + TYPICAL_NAME_WORDS)
        )
        return ScanResult(len(words), phrases, texts, mentions, best.label, score / 2)

    def _statistics(self, words: Sequence[bytes]) -> MatchingStatistics:
        """Return matching statistics for matches that are long or may complete a phrase or name."""
        completed = self.automaton.completed
        match_stats = self.automaton.matching_statistics(words, self.shortest)
        return [
            stat
            for stat in match_stats
            if stat[2] >= MIN_MATCH_WORDS or completed[stat[1]]
        ]

    def _whole_matches(
        self, match_stats: MatchingStatistics, entry_ids: range
    ) -> list[Finding]:
        return [
            Finding(self.labels[entry_id], stop - size, stop, size, 1.0)
            for stop, state, length in match_stats
            for entry_id in self.automaton.completed[state]
            if entry_id in entry_ids and (size := self.sizes[entry_id]) <= length
        ]

    def _covered_templates(self, match_stats: MatchingStatistics) -> Iterator[Finding]:
        for cluster in _cluster_matches(match_stats, self.min_span):
            for template_id, matches in self._long_matches(cluster).items():
                for covered, start, stop, _ in find_best_chains(matches):
                    coverage = covered / self.sizes[template_id]
                    is_excerpt = covered >= max(
                        EXCERPT_WORDS, EXCERPT_DENSITY * (stop - start)
                    )
                    if coverage >= self.min_coverage or is_excerpt:
                        yield Finding(
                            self.labels[template_id], start, stop, covered, coverage
                        )

    def _long_matches(
        self, match_stats: MatchingStatistics
    ) -> dict[int, list[MatchChain]]:
        """Return right-maximal matches as single-match chains, grouped by template.

        A match must be long enough to be unique within its template, because boilerplate such as
        "of this License" does not identify a position in the license.
        """
        stops = {}
        for stop, state, match_length in match_stats:
            for template_id, end, length in (
                self._anchors(state) if match_length >= MIN_MATCH_WORDS else ()
            ):
                if template_id >= self.names.stop:
                    stops[template_id, stop - min(length, match_length), end - stop] = (
                        stop
                    )
        matches = defaultdict(list)
        for (template_id, start, offset), stop in stops.items():
            matches[template_id].append(
                MatchChain(stop - start, start, stop, stop + offset)
            )
        return matches


def find_best_chains(matches: Iterable[MatchChain]) -> list[MatchChain]:
    """For each match against one template, find the highest-coverage chain ending at that match.

    A match contributes only as many words as it advances in both the document and the template.
    Ties go to the chain with the shortest span.
    """
    chains: list[MatchChain] = []
    for match in sorted(matches, key=lambda match: match.stop):
        best = (match.covered, match.start)
        window_start = bisect_left(
            chains, match.start - MAX_GAP_WORDS, key=lambda chain: chain.stop
        )
        for chain in chains[window_start:]:
            advance = min(
                match.stop - chain.stop, match.template_stop - chain.template_stop
            )
            if advance > 0:
                start = min(chain.start, match.start)
                best = max(best, (chain.covered + min(match.covered, advance), start))
        chains.append(MatchChain(*best, match.stop, match.template_stop))
    return chains


def _cluster_matches(
    match_stats: MatchingStatistics, min_span: int
) -> Iterator[MatchingStatistics]:
    """Yield clusters of matches that are close enough to chain and span ``min_span`` words or more."""
    first = 0
    for last, (stop, _, _) in enumerate(match_stats):
        lookahead = match_stats[last + 1 : last + 2]
        if all(
            next_stop - length - stop > MAX_GAP_WORDS
            for next_stop, _, length in lookahead
        ):
            first_stop, _, first_length = match_stats[first]
            if stop - first_stop + first_length >= min_span:
                yield match_stats[first : last + 1]
            first = last + 1


def _finding_sort_key(finding: Finding) -> tuple:
    return -finding.covered * finding.coverage, finding.start, finding.label


def _select_non_overlapping(
    candidates: Iterable[Finding], used_mask: bytearray
) -> list[Finding]:
    """Greedily select the best findings on unused words and return them in document order.

    Marks the selected words in ``used_mask`` in place.
    """
    selected = []
    for finding in sorted(candidates, key=_finding_sort_key):
        if used_mask.find(1, finding.start, finding.stop) < 0:
            used_mask[finding.start : finding.stop] = b"\x01" * (
                finding.stop - finding.start
            )
            selected.append(finding)
    return sorted(selected, key=lambda finding: finding.start)


@lru_cache(maxsize=1)
def _get_worker_scanner(settings: tuple) -> LicenseScanner:
    return LicenseScanner(*settings)


def _scan_batches(batches: Batches, settings: tuple) -> Iterator[Columns]:
    for batch in batches:
        scanner = _get_worker_scanner(settings)
        results = (scanner.scan(text.as_py()) for text in batch["text"])
        yield {
            "doc_id": batch["doc_id"],
            **dict(zip(ScanResult._fields, zip(*results))),
        }
