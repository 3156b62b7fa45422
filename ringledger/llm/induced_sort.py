"""Build one shard's suffix and longest common prefix (LCP) arrays by external-memory induced sorting.

A suffix is L-type if it is larger than the next one, and S-type otherwise. An S-type suffix directly
after an L-type one is leftmost S-type (LMS). Given the sorted LMS suffixes, an ascending sweep
induces the order of all L-type suffixes, and a descending sweep that of the S-type suffixes. The LMS
suffixes are sorted by ranking the substrings between them and recursing on the string of ranks
(Nong, Zhang and Chan, SA-IS, 2009).

As in eSAIS (Bingmann, Fischer and Osipov, 2013), the suffix array is never materialised. A sweep pops
(position, LCP) entries from a disk-backed priority queue and pushes entries for the preceding
positions. To allow NumPy vectorisation, each priority is a *page* of the alphabet: either several
rare symbols whose suffixes fit in a block, or one frequent symbol whose suffixes are streamed. The
text and ranks need random access and are memory-mapped when large.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from ringledger.llm.arrays import common_prefix_lengths, find_run_boundaries
from ringledger.llm.spill import SpillingQueue, spillable_array

# Memory budget per queue or array. A block holds one suffix per 256 bytes of budget.
MEMORY_BYTES = 16 << 20

_LCP_BITS = 16
MAX_LCP = (1 << _LCP_BITS - 1) - 1

# Suffix positions in sorted order, and each suffix's LCP with the previous one.
Block = tuple[np.ndarray, np.ndarray]


def iter_sorted_suffixes(
    text: np.ndarray, max_lcp: int, memory_bytes: int = MEMORY_BYTES
) -> Iterator[Block]:
    """Yield the suffixes of `text` (small non-negative integers) in descending order, with LCPs capped at `max_lcp`."""
    if not 0 < max_lcp <= MAX_LCP:
        raise ValueError(
            f"common prefixes can be counted up to a limit from 1 to {MAX_LCP}"
        )
    if len(text):
        yield from _RecursionLevel(text, memory_bytes).sort(max_lcp)


def filter_suffix_blocks(
    blocks: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> Iterator[Block]:
    """Yield the suffixes selected by each block's mask, with LCPs relative to the previous selected suffix."""
    running_min = 0
    for positions, lcps, mask in blocks:
        indices = np.flatnonzero(mask)
        minima = np.minimum.reduceat(
            np.append(lcps, MAX_LCP), np.append(0, indices + 1)
        )
        minima[0] = min(minima[0], running_min)
        running_min = minima[-1]
        if len(indices):
            yield positions[indices], minima[:-1]


class _RecursionLevel:
    """One SA-IS recursion level, holding a text and its alphabet partitioned into pages."""

    def __init__(self, text: np.ndarray, memory_bytes: int):
        self.text = text
        self.memory_bytes = memory_bytes
        self.block = max(4, memory_bytes >> 8)
        self.index_type = np.int32 if len(text) < 1 << 30 else np.int64
        offsets = self._array(int(text.max()) + 2, np.int64)
        for chunk in self._parts(len(text)):
            np.add.at(offsets[1:], text[chunk], 1)
        np.cumsum(offsets, out=offsets)
        boundary_symbols = (
            np.searchsorted(offsets, np.arange(0, len(text), self.block), "right") - 1
        )
        frequent_symbols = boundary_symbols[
            offsets[boundary_symbols + 1] - offsets[boundary_symbols] > self.block // 4
        ]
        self.pages = np.unique(
            [0, *boundary_symbols, *(frequent_symbols + 1), len(offsets) - 1]
        ).tolist()
        self.page_of = self._array(len(offsets), np.min_scalar_type(len(self.pages)))
        for page, (start, end) in enumerate(zip(self.pages, self.pages[1:])):
            self.page_of[start:end] = page

    def sort(self, max_lcp: int) -> Iterator[Block]:
        """Sort the LMS suffixes, then induce the order of all other suffixes from them."""
        with self._stacked(self._sorted_stars(max_lcp)) as lms_seeds:
            ascending = self._sweep(lms_seeds, 1, max_lcp)
            l_seeds = self._stacked(
                filter_suffix_blocks(
                    (positions, lcps, ~is_seed)
                    for positions, lcps, is_seed, _ in ascending
                )
            )
        with l_seeds:
            for positions, lcps, _, _ in self._sweep(l_seeds, -1, max_lcp):
                yield positions, lcps

    def _sorted_stars(self, max_lcp: int) -> Iterator[Block]:
        """Yield the LMS suffixes in descending order, converting LCPs from the reduced string to the original text."""
        lms_positions = self._find_stars()
        ranks, num_distinct = self._name_substrings(lms_positions)
        if num_distinct < len(ranks):
            reduced_blocks = iter_sorted_suffixes(
                ranks, (max_lcp + 1) // 2, self.memory_bytes
            )
        else:
            order = self._array(len(ranks), self.index_type)
            for chunk in self._parts(len(ranks)):
                order[num_distinct - 1 - ranks[chunk]] = np.arange(
                    chunk.start, chunk.stop
                )
            reduced_blocks = ((order[chunk], 0) for chunk in self._parts(len(ranks)))
        previous = len(self.text)
        for lms_ids, reduced_lcps in reduced_blocks:
            positions = lms_positions[lms_ids].astype(np.int64)
            lcps = np.minimum(
                lms_positions[lms_ids + reduced_lcps] - positions, max_lcp
            )
            neighbours = np.append(previous, positions[:-1])
            lcps += common_prefix_lengths(
                self.text, neighbours + lcps, positions + lcps, max_lcp - lcps
            )
            previous = positions[-1]
            yield positions, lcps

    def _find_stars(self) -> np.ndarray:
        """Return the LMS positions (local minima of the text), followed by the text length as a sentinel."""
        lms_positions = self._array(len(self.text) // 2 + 1, self.index_type)
        count = 0
        run_starts = np.empty(0, np.int64)
        for chunk in self._parts(len(self.text) - 1):
            run_starts = np.append(
                run_starts[-1:],
                np.flatnonzero(self.text[chunk] != self.text[1:][chunk])
                + chunk.start
                + 1,
            )
            is_decrease = self.text[run_starts] < self.text[run_starts - 1]
            local_minima = run_starts[:-1][is_decrease[:-1] & ~is_decrease[1:]]
            lms_positions[count : count + len(local_minima)] = local_minima
            count += len(local_minima)
        lms_positions[count] = len(self.text)
        return lms_positions[: count + 1]

    def _name_substrings(self, lms_positions: np.ndarray) -> tuple[np.ndarray, int]:
        """Rank the LMS substrings by induced sorting from the unsorted LMS positions (the SA-IS naming step)."""
        count = len(lms_positions) - 1
        ranks = self._array(count, self.index_type)
        lms_id_lookup = self._array(len(self.text) // 2 + 1, self.index_type)
        for chunk in self._parts(count):
            lms_id_lookup[lms_positions[chunk] >> 1] = np.arange(
                chunk.start, chunk.stop
            )
        with self._stacked(
            (lms_positions[chunk].astype(np.int64), 0) for chunk in self._parts(count)
        ) as lms_seeds:
            l_seeds = self._stacked(
                (positions[is_terminal], 0)
                for positions, _, _, is_terminal in self._sweep(lms_seeds, 1, 0)
            )

        num_distinct, lms_ids = 0, np.array([count - 1])
        with l_seeds:
            for positions, _, _, is_terminal in self._sweep(l_seeds, -1, 0):
                lms_ids = np.append(
                    lms_ids[-1], lms_id_lookup[positions[is_terminal] >> 1]
                )
                starts = lms_positions[lms_ids].astype(np.int64)
                sizes = lms_positions[lms_ids + 1] - starts + 1
                limits = np.where(sizes[1:] == sizes[:-1], sizes[1:], 0)
                is_new = (
                    common_prefix_lengths(self.text, starts[:-1], starts[1:], limits)
                    < sizes[1:]
                )
                ranks[lms_ids[1:]] = num_distinct + np.cumsum(is_new)
                num_distinct += int(is_new.sum())
        return np.subtract(num_distinct, ranks, out=ranks), num_distinct

    def _sweep(
        self, seeds: SpillingQueue, direction: int, max_lcp: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Merge the seeds with the suffixes they induce, in ascending (1) or descending (-1) order.

        Yields blocks with two masks: one for seeds and one for induced suffixes where induction stops.
        Each queue entry stores the LCP between its inducing suffix and that of the previous entry.
        A `max_lcp` of 0 skips LCP computation.
        """
        min_lcp_since_push = np.zeros(len(self.pages), np.int64)
        previous = np.array([len(self.text)])
        with SpillingQueue(self.memory_bytes) as queue:
            if direction > 0:
                queue.push(int(self.page_of[self.text[-1]]), previous - 1 << _LCP_BITS)
            for page in range(len(self.pages) - 1)[::direction]:
                is_single_symbol = self.pages[page + 1] - self.pages[page] == 1
                read_page = self._stream_page if is_single_symbol else self._sort_page
                for positions, lcps, is_seed in read_page(
                    page, queue, seeds, direction, max_lcp
                ):
                    induces, target_pages = self._induction(
                        positions, is_seed, direction
                    )
                    inducers = np.flatnonzero(
                        induces
                        if is_single_symbol
                        else induces & (target_pages != page)
                    )
                    inducers = inducers[
                        np.argsort(target_pages[inducers], kind="stable")
                    ]
                    entries, target_pages = (
                        positions[inducers] - 1 << _LCP_BITS,
                        target_pages[inducers],
                    )
                    bounds = find_run_boundaries(target_pages)
                    if max_lcp:
                        lcps[:1] = common_prefix_lengths(
                            self.text, previous, positions[:1], max_lcp
                        )
                        previous, run_starts, run_pages = (
                            positions[-1:],
                            bounds[:-1],
                            target_pages[bounds[:-1]],
                        )
                        rmq, range_starts = (
                            _RangeMinimumTable(np.append(lcps, max_lcp)),
                            np.roll(inducers, 1) + 1,
                        )
                        range_starts[run_starts] = 0
                        inducer_lcps = rmq.between(range_starts, inducers)
                        inducer_lcps[run_starts] = np.minimum(
                            inducer_lcps[run_starts], min_lcp_since_push[run_pages]
                        )
                        np.minimum(
                            min_lcp_since_push, lcps.min(), out=min_lcp_since_push
                        )
                        min_lcp_since_push[run_pages] = rmq.between(
                            inducers[bounds[1:] - 1] + 1, len(lcps)
                        )
                        entries |= inducer_lcps
                    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                        queue.push(int(target_pages[start]), entries[start:end])
                    yield positions, lcps, is_seed, ~(is_seed | induces) & (
                        positions > 0
                    )

    def _induction(
        self, positions: np.ndarray, is_seed: np.ndarray, direction: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether this sweep induces the suffix preceding each position, and that suffix's page."""
        symbols = self.text.take(positions)
        prev_symbols = self.text.take(positions - 1)
        sorts_later = (
            prev_symbols > symbols if direction > 0 else prev_symbols < symbols
        )
        return (sorts_later | (prev_symbols == symbols) & ~is_seed) & (
            positions > 0
        ), self.page_of.take(prev_symbols)

    def _stream_page(
        self,
        page: int,
        queue: SpillingQueue,
        seeds: SpillingQueue,
        _: int,
        max_lcp: int,
    ) -> Iterator:
        """Stream a single-symbol page, which is already sorted: induced suffixes first, then seeds."""
        while len(entries := queue.pop(page, self.block)):
            yield entries >> _LCP_BITS, np.minimum(
                (entries & MAX_LCP) + 1, max_lcp
            ), np.zeros(len(entries), bool)
        lcps = [0]
        while len(entries := seeds.pop(page, self.block, newest_first=True)):
            # The seeds were sorted in the opposite direction, so each LCP belongs to the next entry.
            lcps = np.append(lcps[-1], entries & MAX_LCP)
            yield entries >> _LCP_BITS, lcps[:-1], np.ones(len(entries), bool)

    def _sort_page(
        self,
        page: int,
        queue: SpillingQueue,
        seeds: SpillingQueue,
        direction: int,
        max_lcp: int,
    ) -> Iterator:
        """Sort a multi-symbol page in memory, including the suffixes induced within the page."""
        queued = queue.pop(page, len(self.text))
        page_seeds = seeds.pop(page, len(self.text), newest_first=True)
        root_positions = np.concatenate([queued, page_seeds]) >> _LCP_BITS
        if not len(root_positions):
            return
        frontiers = [root_positions]
        roots = [np.arange(len(root_positions))]
        parents = []
        is_seed, total = roots[0] >= len(queued), 0
        while len(frontiers[-1]):
            induces, target_pages = self._induction(
                frontiers[-1], np.False_ if parents else is_seed, direction
            )
            local_inducers = np.flatnonzero(induces & (target_pages == page))
            parents.append(total + local_inducers)
            total += len(frontiers[-1])
            frontiers.append(frontiers[-1][local_inducers] - 1)
            roots.append(roots[-1][local_inducers])
        positions, roots, parents = map(np.concatenate, (frontiers, roots, parents))

        # Sort order within each symbol: queued suffixes, then suffixes induced within this page, then seeds.
        keys = self.text.take(positions).astype(np.int64) * (direction * total)
        keys[: len(root_positions)] += np.arange(len(root_positions)) + is_seed * len(
            parents
        )
        keys[len(root_positions) :] += len(queued)
        keys[len(root_positions) :] += _chain_ranks(
            keys[parents], parents - len(root_positions)
        )
        order = np.argsort(keys)
        positions = positions[order]
        roots = roots[order]
        lcps = np.zeros(total, np.int64)
        if max_lcp:
            # If adjacent suffixes match until both reach a queue entry, extend their LCP using the stored LCPs.
            depths = (root_positions + ~is_seed)[roots] - positions
            same_depth = depths[1:] == depths[:-1]
            limits = np.where(same_depth, np.minimum(depths[1:], max_lcp), max_lcp)
            lcps[1:] = common_prefix_lengths(
                self.text, positions[:-1], positions[1:], limits
            )
            to_extend = np.flatnonzero(same_depth & (lcps[1:] == depths[1:]))
            rmq = _RangeMinimumTable(
                np.concatenate([queued, [0], page_seeds]) & MAX_LCP
            )
            lcps[to_extend + 1] += rmq.between(
                roots[to_extend] + 1, roots[to_extend + 1]
            )
        yield positions, np.minimum(lcps, max_lcp), (order >= len(queued)) & (
            order < len(root_positions)
        )

    def _stacked(self, blocks: Iterable[Block]) -> SpillingQueue:
        """Enqueue suffixes by page as seeds for a sweep in the opposite direction."""
        queue = SpillingQueue(self.memory_bytes)
        for positions, lcps in blocks:
            pages = self.page_of.take(self.text.take(positions))
            order = np.argsort(pages, kind="stable")
            entries = (positions << _LCP_BITS | lcps)[order]
            pages = pages[order]
            bounds = find_run_boundaries(pages).tolist()
            for start, end in zip(bounds, bounds[1:]):
                queue.push(int(pages[start]), entries[start:end])
        return queue

    def _array(self, size: int, dtype: np.dtype) -> np.ndarray:
        return spillable_array(size, dtype, self.memory_bytes)

    def _parts(self, size: int) -> Iterator[slice]:
        return (
            slice(start, min(start + self.block, size))
            for start in range(0, size, self.block)
        )


def _chain_ranks(keys: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Rank items by the keys along their successor chains using pointer jumping. A negative successor ends a chain."""
    ranks = np.unique(keys, return_inverse=True)[1]
    while len(ranks) and ranks.max() + 1 < len(ranks):
        has_successor = successors >= 0
        ranks = np.unique(
            ranks << 32 | ranks.take(successors, mode="clip") * has_successor,
            return_inverse=True,
        )[1]
        successors = np.where(
            has_successor, successors.take(successors, mode="clip"), -1
        )
    return ranks


class _RangeMinimumTable:
    """Sparse table for range minimum queries (RMQ) over LCP values."""

    def __init__(self, values: np.ndarray):
        self._table = np.empty(
            (len(values).bit_length(), len(values)), np.min_scalar_type(values.max())
        )
        self._table[0] = values
        for level in range(1, len(self._table)):
            half_width = 1 << level - 1
            prev_level = self._table[level - 1]
            np.minimum(
                prev_level[:-half_width],
                prev_level[half_width:],
                out=self._table[level, :-half_width],
            )

    def between(self, starts: np.ndarray, ends: np.ndarray | int) -> np.ndarray:
        """Return the minimum value in each inclusive range [start, end]."""
        levels = ((ends - starts + 1).astype(np.float64).view(np.int64) >> 52) - 1023
        offsets = levels * self._table.shape[1]
        return np.minimum(
            self._table.take(offsets + starts),
            self._table.take(offsets + ends + 1 - (1 << levels)),
        )
