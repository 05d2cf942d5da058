"""Detect licence notices, including ones that are reflowed, edited or interrupted by other text.

Texts are matched against a word-level suffix automaton built from the templates. Long matches that
appear in the same order in the text and a template are chained together, and a chain is reported
as a notice if it covers enough of its template.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from threadmood.llm.batches import Columns, map_texts
from threadmood.llm.inputs import doc_id
from threadmood.llm.licence_templates import PHRASES, TEMPLATES
from threadmood.llm.suffix_automaton import Match, SuffixAutomaton
from threadmood.llm.words import Words, byte_mask

MIN_MATCH_WORDS = 3
MAX_GAP_WORDS = 30
MIN_COVERAGE = 0.7
# Short licence names must match in full, because versions can differ by a single digit.
MIN_PARTIAL_WORDS = 12

_WORD_BYTE_MASK = byte_mask(
    (string.digits + string.ascii_lowercase).encode() + bytes(range(128, 256))
)


class _MatchChain(NamedTuple):
    covered: int
    template: int
    start: int
    end: int
    template_end: int


def scan_licences(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the licence ``mentions`` and ``notices`` for each row.

    Words are runs of letters and digits, ASCII-lowercased and indexed from 0.
    ``mentions`` holds the ``label`` and ``start`` of every occurrence of one of the ``phrases``.
    ``notices`` holds the ``label``, ``start``, exclusive ``end`` and ``coverage`` of each span that
    matches one of a label's ``templates`` or phrases. Overlapping spans are resolved by most
    matched words, then highest coverage, then earliest start.

    Null and empty texts produce a zero word count and empty lists. Duplicate rows are preserved,
    other columns are ignored, and empty input returns no rows.
    """
    broadcast_scanner = docs.sparkSession.sparkContext.broadcast(
        LicenceScanner(templates, phrases)
    )
    schema = """
        doc_id bigint, n_words bigint, mentions array<struct<label: string, start: bigint>>,
        notices array<struct<label: string, start: bigint, end: bigint, coverage: double>>
    """

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            **broadcast_scanner.value.scan(batch["text"]),
        }

    return map_texts(docs.select(doc_id(), "text"), scan_batch, schema)


class LicenceScanner:
    """Matches texts against labelled licence phrases and templates using a suffix automaton."""

    def __init__(
        self, templates: Mapping[str, Sequence[str]], phrases: Mapping[str, str]
    ):
        patterns = list(phrases.items())
        patterns += [
            (text, label) for label, texts in templates.items() for text in texts
        ]
        words = _split_words(pa.array([text for text, _ in patterns], pa.string()))
        if not patterns or not words.counts.all():
            raise ValueError(
                "there must be a phrase or template, and each must have a word"
            )
        self.labels = [label for _, label in patterns]
        self.n_phrases = len(phrases)
        self.vocabulary = words.vocabulary
        self.lengths = words.counts.tolist()
        self.min_match = min(MIN_MATCH_WORDS, *self.lengths)
        pattern_tokens = np.split(words.codes, words.offsets[1:-1])
        self.automaton = SuffixAutomaton([tokens.tolist() for tokens in pattern_tokens])

    def scan(self, texts: pa.Array) -> Columns:
        """Return the word count, mentions and notices for each text."""
        words = _split_words(texts)
        mentions = [[]] * len(texts)
        notices = [[]] * len(texts)
        for text_idx, matches in self._matches(words).items():
            mentions[text_idx] = [
                (self.labels[match.template], match.start)
                for match in sorted(
                    matches, key=lambda match: (match.start, match.template)
                )
                if match.template < self.n_phrases
                and match.length == self.lengths[match.template]
            ]
            notices[text_idx] = self._notices(matches, words.counts[text_idx])
        return {"n_words": words.counts, "mentions": mentions, "notices": notices}

    def _matches(self, words: Words) -> dict[int, list[Match]]:
        """Return the maximal matches, keyed by text index.

        Out-of-vocabulary words reset the automaton, so only runs of known words are scanned.
        """
        vocab_indices = (
            pc.index_in(words.vocabulary, self.vocabulary).fill_null(-1).to_numpy()
        )
        tokens = vocab_indices[words.codes]
        positions = np.flatnonzero(tokens >= 0)
        run_offsets = np.flatnonzero(
            np.diff(positions + words.owners[positions], prepend=-2) != 1
        )
        lengths = np.diff(run_offsets, append=len(positions))
        is_long_enough = lengths >= self.min_match
        starts = positions[run_offsets[is_long_enough]]
        lengths = lengths[is_long_enough]
        text_indices = words.owners[starts]
        runs = np.column_stack(
            [
                text_indices,
                starts,
                starts + lengths,
                starts - words.offsets[text_indices],
            ]
        )
        matches = defaultdict(list)
        for text_idx, start, stop, start_in_text in runs.tolist():
            run = tokens[start:stop].tolist()
            if run_matches := self.automaton.maximal_matches(
                run, self.min_match, start_in_text
            ):
                matches[text_idx] += run_matches
        return matches

    def _notices(
        self, matches: Sequence[Match], n_words: int
    ) -> list[tuple[str, int, int, float]]:
        candidates = []
        for template, template_matches in groupby(
            sorted(matches), lambda match: match.template
        ):
            for chain in _find_best_chains(list(template_matches)):
                coverage = chain.covered / self.lengths[template]
                if (
                    coverage == 1
                    or coverage >= MIN_COVERAGE
                    and chain.covered >= MIN_PARTIAL_WORDS
                ):
                    candidates.append(
                        (-chain.covered, -coverage, chain.start, chain.end, template)
                    )
        is_covered, notices = np.zeros(n_words, bool), []
        for _, neg_coverage, start, end, template in sorted(candidates):
            if not is_covered[start:end].any():
                is_covered[start:end] = True
                notices.append((self.labels[template], start, end, -neg_coverage))
        return sorted(notices, key=lambda notice: notice[1])


def _split_words(texts: pa.Array) -> Words:
    return Words.split(pc.ascii_lower(texts), _WORD_BYTE_MASK)


def _find_best_chains(matches: Sequence[Match]) -> Iterator[_MatchChain]:
    """Yield the best chain ending at each match, given one template's matches in text order."""
    active_chains: list[_MatchChain] = []
    for template, start, offset, length in matches:
        active_chains = [
            chain for chain in active_chains if start - chain.end <= MAX_GAP_WORDS
        ]
        candidates = [(length, start)]
        for chain in active_chains:
            overlap = max(chain.end - start, chain.template_end - offset, 0)
            if overlap < length and offset - chain.template_end <= MAX_GAP_WORDS:
                candidates.append((chain.covered + length - overlap, chain.start))
        covered, chain_start = max(candidates)
        active_chains.append(
            _MatchChain(covered, template, chain_start, start + length, offset + length)
        )
        yield active_chains[-1]
