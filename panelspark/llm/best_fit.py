"""Best-fit bin packing in logarithmic time per item, as in Ding et al. (2024), "Fewer Truncations"."""


class BestFitPacker:
    """Assigns each item to the open bin with the least free space that fits it, or to a new bin if none does.

    A segment tree has one leaf per amount of free space, storing that amount if some bin has it and 0 otherwise.
    Internal nodes store the maximum of their leaves. The tree size depends on the capacity, not the number of bins.
    """

    def __init__(self, capacity: int):
        self.capacity, self.n_bins = capacity, 0
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._bins_with_room = [[] for _ in range(capacity)]

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        if not 0 < size <= self.capacity:
            raise ValueError(
                f"A piece of {size} tokens does not fit a sequence of 1 to {self.capacity}."
            )
        if free_space := self._tightest_room(size):
            bin_id = self._bins_with_room[free_space].pop()
            self._refresh(free_space)
        else:
            bin_id, free_space = self.n_bins, self.capacity
            self.n_bins += 1
        if free_space > size:
            self._bins_with_room[free_space - size].append(bin_id)
            self._refresh(free_space - size)
        return bin_id, self.capacity - free_space

    def _tightest_room(self, size: int) -> int:
        """Return the smallest free space among open bins that fits the item, or 0 if none fits."""
        tree, node = self._most_room, 1
        if tree[node] < size:
            return 0
        while node < self._first_leaf:
            node = 2 * node if tree[2 * node] >= size else 2 * node + 1
        return tree[node]

    def _refresh(self, free_space: int) -> None:
        tree = self._most_room
        node = self._first_leaf + free_space
        tree[node] = free_space if self._bins_with_room[free_space] else 0
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
