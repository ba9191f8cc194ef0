"""A minimal acyclic transducer from words to token ids (Mihov and Maurel, 2001), laid out for memory mapping.

Ids are emitted on the earliest arc where they are common to all words passing through it. Equivalent states, with the
same transitions and outputs, are then merged, so words share suffixes as well as prefixes.
"""

from collections.abc import Mapping, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from habitlens.llm.slabs import texts_to_buffers, lengths_to_offsets, expand_ranges

# Word terminator; this byte never occurs in UTF-8. Its arc emits any remaining token ids.
_END_OF_WORD = 0xFF

_N_SECTIONS = 5


def compile_transducer(entries: Mapping[str, Sequence[int]]) -> bytes:
    """Compile ``entries`` to the binary format read by :class:`Transducer`.

    Words must be short, since compilation recurses once per byte.
    """
    states: dict[tuple, int] = {(): 0}
    words = sorted(
        (word.encode() + bytes([_END_OF_WORD]), tuple(ids))
        for word, ids in entries.items()
    )
    start_state = _compile_state(words, 0, 0, states)
    arcs = [
        (state << 8 | label, target, ids)
        for out_arcs, state in states.items()
        for label, ids, target in out_arcs
    ]
    sections = [
        [start_state],
        [key for key, _, _ in arcs] + [np.iinfo(np.uint32).max],
        [target for _, target, _ in arcs],
        lengths_to_offsets(np.array([len(ids) for _, _, ids in arcs], int)).tolist(),
        [token_id for _, _, ids in arcs for token_id in ids],
    ]
    return b"".join(
        np.array(section, "<u4").tobytes()
        for section in [list(map(len, sections)), *sections]
    )


def _compile_state(
    words: list[tuple[bytes, tuple]],
    depth: int,
    n_emitted: int,
    states: dict[tuple, int],
) -> int:
    """Return the state id for sorted words sharing a ``depth``-byte prefix that has emitted ``n_emitted`` token ids.

    ``states`` maps outgoing arcs to state ids, so equivalent states are deduplicated.
    """
    by_label: dict[int, list] = {}
    for entry in words:
        by_label.setdefault(entry[0][depth], []).append(entry)
    arcs = []
    for label, group in by_label.items():
        output_prefix = (
            commonprefix([ids for _, ids in group]) if len(group) > 1 else group[0][1]
        )
        target = (
            0
            if label == _END_OF_WORD
            else _compile_state(group, depth + 1, len(output_prefix), states)
        )
        arcs.append((label, output_prefix[n_emitted:], target))
    return states.setdefault(tuple(arcs), len(states))


class Transducer:
    """A compiled transducer, memory-mapped so that all workers on a host share one copy.

    The file contains, in order: section lengths, the start state, arc keys (packed state and label), arc targets, each
    arc's offset into the token ids, and the token ids. Arcs are sorted by state and label.
    """

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, "<u4", mode="r"))
        sections = np.split(data[_N_SECTIONS:], np.cumsum(data[: _N_SECTIONS - 1]))
        (self._start,), self._keys, self._targets, self._id_offsets, self._ids = (
            sections
        )

    @property
    def n_states(self) -> int:
        """The number of states, including the final state. The start state is created last, so its id is highest."""
        return int(self._start) + 1

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.LargeListArray]:
        """Return a mask of known words and their token ids. Traversal is vectorized across words, one byte per step."""
        raw, offsets = texts_to_buffers(words)
        labels = np.insert(np.frombuffer(raw, np.uint8), offsets[1:], _END_OF_WORD)
        lengths = np.diff(offsets) + 1
        starts = lengths_to_offsets(lengths)[:-1]

        traversed_arcs = np.full(len(labels), -1)
        positions = starts
        states = np.full(len(words), self._start, np.uint32)
        while len(positions):
            keys = states << 8 | labels[positions]
            arcs = np.searchsorted(self._keys, keys)
            has_arc = self._keys[arcs] == keys
            positions = positions[has_arc]
            arcs = arcs[has_arc]
            traversed_arcs[positions] = arcs
            has_next = labels[positions] != _END_OF_WORD
            positions = positions[has_next] + 1
            states = self._targets[arcs[has_next]]

        is_known = traversed_arcs[starts + lengths - 1] >= 0
        path = traversed_arcs[expand_ranges(starts[is_known], lengths[is_known])]
        id_starts = self._id_offsets[path].astype(np.int64)
        n_ids = self._id_offsets[path + 1] - id_starts
        ids = self._ids[expand_ranges(id_starts, n_ids)].astype(np.int32)
        return is_known, pa.LargeListArray.from_arrays(
            lengths_to_offsets(n_ids)[lengths_to_offsets(lengths[is_known])], ids
        )
