"""A prefix tree over sets, and the search for all sets that overlap enough.

Sets are written in one order, commonest element first, and sorted; each set then adds
one branch, the part in which it differs from the set before it. A search walks the
branches from the trunk outwards. It counts a shared beginning once, and leaves a branch
as soon as what remains of either set can't reach the overlap that is asked for.
"""

from __future__ import annotations

#: Cells (queries x elements) that a search looks at together.
CELLS = 1 << 21


class PrefixTree:
    """Tree over ``sets``, non-empty sorted arrays of distinct values."""

    def __init__(self, sets: list) -> None:
        import numpy as np

        self.sizes = np.array([len(s) for s in sets])
        values, ids, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(values), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(values))
        # Elements of one set only can't be shared; they count in the size alone.
        self.width = int((counts > 1).sum())
        ranks = rank[ids.ravel()]
        ends = np.cumsum(self.sizes)
        self.paths = [np.sort(r[r < self.width]) for r in np.split(ranks, ends[:-1])]
        order = sorted(range(len(sets)), key=lambda i: self.paths[i].astype(">u4").tobytes())
        self._grow(order)

    def _grow(self, order: list[int]) -> None:
        """Branches of each level as (sets, parents, where they leave the parent, elements, starts)."""
        import numpy as np

        n = len(order)
        level, parent, leaves = np.zeros(n, int), np.full(n, -1), np.zeros(n, int)
        trunk: list[int] = []  # branches on the way to the last set, outermost last
        before = None
        for i in order:
            path = self.paths[i]
            shared = 0
            if before is not None:
                other = self.paths[before]
                m = min(len(path), len(other))
                differs = np.flatnonzero(path[:m] != other[:m])
                shared = int(differs[0]) if len(differs) else m
                while trunk and leaves[trunk[-1]] >= shared > 0:
                    trunk.pop()
                if shared == 0:
                    trunk = []
            if trunk:
                parent[i], level[i] = trunk[-1], level[trunk[-1]] + 1
            leaves[i] = shared
            trunk.append(i)
            before = i
        self.levels = []
        for depth in range(int(level.max()) + 1):
            sets = np.flatnonzero(level == depth)
            parts = [self.paths[i][leaves[i] :] for i in sets.tolist()]
            starts = np.concatenate(([0], np.cumsum([len(p) for p in parts])))
            self.levels.append((sets, parent[sets], leaves[sets], np.concatenate(parts), starts))
        self.leaves, self.level = leaves, level
        # Most elements that any set on a branch or beyond still has where the branch begins.
        self.beyond = np.array([len(p) for p in self.paths])
        self.least = self.sizes.copy()
        for sets, parents, *_ in reversed(self.levels[1:]):
            np.maximum.at(self.beyond, parents, self.beyond[sets])
            np.minimum.at(self.least, parents, self.least[sets])

    def overlaps(self, queries: list[int], percent: int):
        """Elements that each query shares with each set; pairs that can't reach a
        Jaccard similarity of ``percent`` may show fewer."""
        import numpy as np

        q = len(queries)
        asked = np.zeros((q, self.width), np.int32)
        for row, i in enumerate(queries):
            asked[row, self.paths[i]] = 1
        sizes = self.sizes[queries]
        passed = np.concatenate((np.zeros((q, 1), np.int32), np.cumsum(asked, axis=1, dtype=np.int32)), axis=1)
        total = np.zeros((q, len(self.sizes)), np.int32)
        sums: dict[int, tuple] = {}
        alive_sets = np.zeros(len(self.sizes), bool)
        for depth, (sets, parents, leaves, elements, starts) in enumerate(self.levels):
            base = np.zeros((q, len(sets)), np.int32)
            if depth:
                running, place, at = sums[depth - 1]
                # Branches off one that was left are left too, wherever this points.
                where = np.minimum(place[parents] + leaves - self.leaves[parents], running.shape[1] - 1)
                base = at[:, parents] + running[:, where] - running[:, place[parents]]
            first = np.minimum(elements[np.minimum(starts[:-1], max(len(elements) - 1, 0))], self.width - 1) if len(elements) else np.zeros(len(sets), int)
            left = np.minimum(passed[:, -1:] - passed[:, first], self.beyond[sets] - leaves)
            need = percent * (sizes[:, None] + np.maximum(self.least[sets], sizes[:, None] * percent // 100)) / (100 + percent)
            open_ = (base + left >= need).any(axis=0)
            if depth:
                open_ &= alive_sets[parents]
            alive_sets[sets] = open_
            base[:, ~open_] = 0
            lengths = np.where(open_, np.diff(starts), 0)
            new = np.concatenate(([0], np.cumsum(lengths)))
            kept = elements[np.repeat(open_, np.diff(starts))]
            running = np.concatenate((np.zeros((q, 1), np.int32), np.cumsum(asked[:, kept], axis=1, dtype=np.int32)), axis=1)
            place = np.zeros(len(self.sizes), int)
            place[sets] = new[:-1]
            at = np.zeros((q, len(self.sizes)), np.int32)
            at[:, sets] = base
            sums = {depth: (running, place, at)}
            total[:, sets] = base + running[:, new[1:]] - running[:, new[:-1]]
        return total

    def groups(self, percent: int):
        """For each set the first set of its group: groups are joined by pairs whose
        Jaccard similarity is at least ``percent`` in a hundred."""
        import numpy as np

        n = len(self.sizes)
        label = np.arange(n)
        if not self.width:
            return label
        step = max(1, CELLS // max(self.width, sum(len(x[3]) for x in self.levels), n))
        for a in range(0, n, step):
            queries = list(range(a, min(a + step, n)))
            shared = self.overlaps(queries, percent)
            linked = (100 + percent) * shared.astype(np.int64) >= percent * (self.sizes[queries][:, None] + self.sizes[None, :])
            for row, i in enumerate(queries):
                met = np.unique(label[linked[row]])
                if len(met) > 1 or (len(met) and met[0] != label[i]):
                    met = np.union1d(met, label[i : i + 1])
                    label[np.isin(label, met)] = met[0]
        return label
