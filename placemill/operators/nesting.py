"""Match the start and end tags in a batch of pages."""

from collections import defaultdict

import numpy as np

from placemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A vectorised pass must match more than this fraction of remaining tags, keeping total work linear.
_MIN_FRACTION = 0.05


def element_ends(
    start_mask: np.ndarray,
    end_mask: np.ndarray,
    tag_ids: np.ndarray,
    page_offsets: np.ndarray,
) -> np.ndarray:
    """Return the exclusive end index of each token's subtree.

    `tag_ids` are integer-encoded tag names, and consecutive `page_offsets` delimit each page. An
    unclosed element ends with its parent or its page, and unmatched end tags are ignored.

    A start tag immediately followed by its end tag does not affect any other tag. Such pairs are
    removed in vectorised passes over the whole batch; only the remainder is matched with a stack.
    """
    page_ends = page_offsets[1:].repeat(np.diff(page_offsets))
    ends = np.where(
        start_mask,
        page_ends,
        np.arange(1, len(start_mask) + 1, dtype=page_offsets.dtype),
    )
    remaining = np.flatnonzero(start_mask | end_mask)
    # Include the page in the key so that tags never match across pages.
    keys = (
        page_ends[remaining].astype(np.int64) * (tag_ids.max(initial=0) + 1)
        + tag_ids[remaining]
    )
    is_start = start_mask[remaining]

    while True:
        pairs = np.flatnonzero(is_start[:-1] & ~is_start[1:] & (keys[:-1] == keys[1:]))
        if 2 * len(pairs) <= _MIN_FRACTION * len(remaining):
            break
        ends[remaining[pairs]] = remaining[pairs + 1]
        unmatched = np.ones(len(remaining), bool)
        unmatched[pairs] = unmatched[pairs + 1] = False
        remaining = remaining[unmatched]
        keys = keys[unmatched]
        is_start = is_start[unmatched]

    stack, open_count = [], defaultdict(int)
    for index, key, is_start_tag in zip(
        remaining.tolist(), keys.tolist(), is_start.tolist()
    ):
        if is_start_tag:
            stack.append((key, index))
            open_count[key] += 1
            continue
        closed_key = None
        while closed_key != key and open_count[key]:
            closed_key, start = stack.pop()
            open_count[closed_key] -= 1
            ends[start] = index
    return ends
