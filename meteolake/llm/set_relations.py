"""Index-level and answer-level skipping for the set similarity join.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join" (VLDB 2017).

- Each shingle's posting list is split into blocks by set size, and each block is sorted by shingle position.
  Once an entry occurs too late in its set to meet the threshold, the rest of its block is skipped.
- Highly similar sets form a family, stored as a head set plus each member's delta from it. Only heads are
  intersected in full. Member overlaps are derived from the head overlap and the small deltas.
"""

from collections import deque
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from meteolake.llm.arrays import contains, from_list_array, row_indices, concat_ranges
from meteolake.llm.links import Nodes
from meteolake.llm.tasks import Batches

# Array columns that describe a family. Member i's delta from the head is the next n_changes[i] values of changes.
MEMBER_COLUMNS = ("ids", "copies", "sizes", "head", "n_changes", "changes")
# A family's inverted index entries: each shingle in its members' prefixes, the minimum size of a member with
# that shingle in its prefix, and the maximum candidate size such a member could still match from that position.
INDEX_ENTRY_COLUMNS = ("shingle", "size", "reach")
FAMILY_SCHEMA = ", ".join(
    [
        "family bigint, clique bigint",
        *(f"{name} array<bigint>" for name in (*MEMBER_COLUMNS, *INDEX_ENTRY_COLUMNS)),
    ]
)

_FAMILY_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(("family", "clique"), pa.int64())
    | dict.fromkeys((*MEMBER_COLUMNS, *INDEX_ENTRY_COLUMNS), pa.list_(pa.int64()))
)
_MAX_OPEN_FAMILIES = 8
_SHINGLES_PER_BATCH = 2**18
_COLUMNS_PER_BATCH = 2048
_PROBES_PER_BATCH = 1024


class _FamilyBuilder:
    """Accumulates the members and index entries of one family."""

    def __init__(self, head: np.ndarray, clique: int | None, threshold: Fraction):
        self.head = head
        self._clique = clique
        self._threshold = threshold
        self.members: list[tuple[int, int, int]] = []
        self.held = len(head)
        self._changes: list[np.ndarray] = []
        self._entries: list[np.ndarray] = []

    def admit(self, set_id: int, copies: int, size: int, shingles: np.ndarray) -> bool:
        """Add the set if its delta from the head is under half its shingle count. Return whether it was added."""
        changes = np.setxor1d(self.head, shingles, assume_unique=True)
        if 2 * len(changes) >= len(shingles):
            return False
        numerator, denominator = self._threshold.as_integer_ratio()
        # Positional filter: the overlap of two sets is at most the length of the suffix from their first shared shingle.
        suffix_lengths = np.arange(
            len(shingles), -(-size * numerator // denominator) - 1, -1
        )
        max_match_size = suffix_lengths * (numerator + denominator) // numerator - size
        self.members.append((set_id, copies, size))
        self._changes.append(changes)
        self._entries.append(
            np.array(
                [
                    shingles[: len(max_match_size)],
                    np.full(len(max_match_size), size),
                    max_match_size,
                ]
            )
        )
        self.held += len(changes) + len(max_match_size)
        return True

    def row(self) -> list:
        """Return the family as a row matching ``FAMILY_SCHEMA``."""
        entries = np.hstack(self._entries)
        shingle, size, max_match_size = entries[:, entries[0].argsort()]
        shingle, starts = np.unique(shingle, return_index=True)
        index_columns = (
            shingle,
            np.minimum.reduceat(size, starts),
            np.maximum.reduceat(max_match_size, starts),
        )
        change_columns = list(map(len, self._changes)), np.concatenate(self._changes)
        return [
            self.members[0][0],
            self._clique,
            *zip(*self.members),
            self.head,
            *change_columns,
            *index_columns,
        ]


def form_families(batches: Batches, threshold: Fraction, max_members: int) -> Batches:
    """Group sets sorted by ``clique`` and ``anchor`` into families. The grouping affects performance only.

    Each input row has an ``id``, ``copies`` and the full set ``size``. ``shingles`` holds only the shingles
    shared with at least one other set, rarest first.
    """
    rows, buffered_shingles = [], 0
    for family in _iter_completed_families(batches, threshold, max_members):
        rows.append(family.row())
        buffered_shingles += family.held
        if buffered_shingles >= _SHINGLES_PER_BATCH:
            yield pa.record_batch(
                list(map(list, zip(*rows))), schema=_FAMILY_ARROW_SCHEMA
            )
            rows, buffered_shingles = [], 0
    if rows:
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_FAMILY_ARROW_SCHEMA)


def _iter_completed_families(
    batches: Batches, threshold: Fraction, max_members: int
) -> Iterator[_FamilyBuilder]:
    open_families, current_key = deque(), None
    for batch in batches:
        values, bounds = from_list_array(batch["shingles"])
        columns = (
            batch[name].to_pylist()
            for name in ("clique", "anchor", "id", "copies", "size")
        )
        for (start, stop), clique, anchor, *member in zip(pairwise(bounds), *columns):
            while open_families and (
                (clique, anchor) != current_key
                or len(open_families) > _MAX_OPEN_FAMILIES
            ):
                yield open_families.pop()
            current_key, shingles = (clique, anchor), values[start:stop]
            if family := next(
                (family for family in open_families if family.admit(*member, shingles)),
                None,
            ):
                open_families.remove(family)
            else:
                family = _FamilyBuilder(np.sort(shingles), clique, threshold)
                family.admit(*member, shingles)
            if (
                len(family.members) >= max_members
                or family.held - len(family.head) >= _SHINGLES_PER_BATCH
            ):
                yield family
            else:
                open_families.appendleft(family)
    yield from open_families


def scan_lists(tiles: pa.RecordBatch, bounds: np.ndarray) -> Batches:
    """Yield the candidate family pairs in each posting list tile that pass the size and positional filters."""
    tile = row_indices(np.diff(bounds))
    order = np.lexsort((-tiles["reach"].to_numpy(), tiles["size"].to_numpy(), tile))
    column_names = ("family", "clique", "size", "reach", "part", "low", "high")
    family, clique, size, max_match_size, part, low, high = (
        tiles[name].to_numpy()[order] for name in column_names
    )
    # Pack two values into one composite key, so a single binary search covers all tiles or all blocks.
    block_keys, block_starts, block = np.unique(
        tile << 32 | size, return_index=True, return_inverse=True
    )
    entry_keys = (block << 32) - max_match_size
    for batch_start in range(0, len(family), _PROBES_PER_BATCH):
        probe = np.arange(
            batch_start, min(batch_start + _PROBES_PER_BATCH, len(family))
        )
        block_counts = np.maximum(
            block_keys.searchsorted(tile[probe] << 32 | max_match_size[probe], "right")
            - block[probe],
            0,
        )
        candidate_blocks = concat_ranges(block[probe], block_counts)
        probe = np.repeat(probe, block_counts)
        start = np.maximum(block_starts[candidate_blocks], probe + 1)
        entry_counts = np.maximum(
            entry_keys.searchsorted((candidate_blocks << 32) - size[probe], "right")
            - start,
            0,
        )
        entry = concat_ranges(start, entry_counts)
        probe = np.repeat(probe, entry_counts)
        should_emit = ((low[probe] == high[probe]) | (part[probe] != part[entry])) & (
            clique[probe] != clique[entry]
        )
        endpoints = family[probe[should_emit]], family[entry[should_emit]]
        pairs = pa.table(
            {"left": np.minimum(*endpoints), "right": np.maximum(*endpoints)}
        )
        yield from pairs.group_by(["left", "right"], use_threads=False).aggregate(
            []
        ).to_batches()


class Family:
    """A delta-encoded family. Each change is a shingle that a member adds to (+1) or removes from (-1) the head."""

    def __init__(self, ids, copies, sizes, head, n_changes, changes):
        self.nodes = Nodes(ids, copies)
        self.sizes = sizes
        self.head = head
        self.changes = changes
        self._member = row_indices(n_changes)
        self._sign = np.where(contains(head, changes), -1, 1)

    def overlaps(self, other: "Family") -> np.ndarray:
        """Return the matrix of shared shingle counts between this family's members and those of ``other``."""
        head_overlaps = contains(self.head, other.head).sum() + other._effect_on(
            self.head
        )
        member_overlaps = head_overlaps + self._effect_on(other.head)[:, None]
        shared_changes = np.intersect1d(self.changes, other.changes)
        for start in range(0, len(shared_changes), _COLUMNS_PER_BATCH):
            shingles = shared_changes[start : start + _COLUMNS_PER_BATCH]
            member_overlaps += (
                self._signs_at(shingles) @ other._signs_at(shingles).T
            ).astype(np.int64)
        return member_overlaps

    def _effect_on(self, shingles: np.ndarray) -> np.ndarray:
        """Return each member's overlap with the sorted ``shingles``, minus the head's overlap."""
        overlap_deltas = self._sign * contains(shingles, self.changes)
        return np.bincount(self._member, overlap_deltas, len(self.sizes)).astype(
            np.int64
        )

    def _signs_at(self, shingles: np.ndarray) -> np.ndarray:
        signs = np.zeros((len(self.sizes), len(shingles)), np.float32)
        found = contains(shingles, self.changes)
        signs[self._member[found], shingles.searchsorted(self.changes[found])] = (
            self._sign[found]
        )
        return signs


def compare_families(
    batches: Batches, threshold: Fraction
) -> Iterator[tuple[Nodes, Nodes, np.ndarray]]:
    """Yield the nodes and Jaccard match matrix for each row's ``left`` and ``right`` families, which may be the same."""
    numerator, denominator = threshold.as_integer_ratio()
    for batch in batches:
        for left, right in zip(
            _unpack_families(batch["left"]), _unpack_families(batch["right"])
        ):
            overlaps = left.overlaps(right)
            is_match = denominator * overlaps >= numerator * (
                left.sizes[:, None] + right.sizes - overlaps
            )
            yield left.nodes, right.nodes, (
                np.triu(is_match, 1)
                if left.nodes.ids[0] == right.nodes.ids[0]
                else is_match
            )


def _unpack_families(structs: pa.Array) -> Iterator[Family]:
    columns = [from_list_array(structs.field(name)) for name in MEMBER_COLUMNS]
    for row in range(len(structs)):
        yield Family(
            *(values[bounds[row] : bounds[row + 1]] for values, bounds in columns)
        )
