"""Linear-time suffix array construction by grouping, without recursion or substring renaming.

Suffixes are first grouped by their longest Lyndon prefix. The order within each group is then
induced from suffixes that are already placed (Baier, "Linear-time suffix sorting", 2016).

The end of the text acts as a sentinel that sorts before every byte. In the lists below it is also
index -1, the parent of every suffix that has no previous smaller suffix.
"""

_END_GROUP = 256
_PLACED = -1


def build_suffix_array(text: bytes) -> list[int]:
    """Return the start positions of all non-empty suffixes in lexicographic order."""
    group_ids, next_slot, previous_smaller = _group_by_lyndon_prefix(text)
    group_ids[-1] = _PLACED
    suffixes = [len(text)] * (len(text) + 1)
    # For each suffix in ascending order, place those whose Lyndon prefix ends just before it.
    for suffix in suffixes:
        position = suffix - 1
        while (group_id := group_ids[position]) != _PLACED:
            suffixes[next_slot[group_id]] = position
            next_slot[group_id] += 1
            group_ids[position] = _PLACED
            position = previous_smaller[position]
    return suffixes[1:]


def _group_by_lyndon_prefix(text: bytes) -> tuple[list[int], list[int], list[int]]:
    """Return each position's group id, each group's first slot, and the previous smaller suffixes.

    Positions are initially grouped by first byte, and groups are processed in descending order.
    The highest unprocessed group is final. Its prefix extends the prefixes of its members'
    previous smaller suffixes, which therefore move to a new group just above their old one.
    """
    group_ids = [*text, _END_GROUP]
    members: list[list[int]] = [[] for _ in range(_END_GROUP + 1)]
    for position, first_byte in enumerate(group_ids):
        members[first_byte].append(position)
    sizes = list(map(len, members))
    lower = list(range(-1, _END_GROUP))
    higher = [*range(1, _END_GROUP + 1), -1]
    # Positions are removed from this linked list when their group is processed. At that point a
    # position's left neighbor is in a lower group, which makes it the previous smaller suffix.
    left = list(range(-1, len(text)))
    right = list(range(1, len(text) + 2))

    first_slot = [0] * (len(text) + len(members))
    free_slots = len(text) + 1
    current_group = lower[_END_GROUP]
    while current_group >= 0:
        free_slots = first_slot[current_group] = free_slots - sizes[current_group]
        first_new_group = len(members)
        for position in members[current_group]:
            if group_ids[position] != current_group:
                continue
            parent = left[position]
            successor = right[position]
            right[parent], left[successor] = successor, parent
            old_group = group_ids[parent]
            if higher[old_group] < first_new_group:
                # Moving the only member of a group would not change the order.
                if sizes[old_group] == 1 and old_group < first_new_group:
                    continue
                lower.append(old_group)
                higher.append(higher[old_group])
                lower[higher[old_group]] = len(members)
                higher[old_group] = len(members)
                members.append([])
                sizes.append(0)
            new_group = group_ids[parent] = higher[old_group]
            members[new_group].append(parent)
            sizes[old_group] -= 1
            sizes[new_group] += 1
        current_group = lower[current_group]
    return group_ids, first_slot, left
