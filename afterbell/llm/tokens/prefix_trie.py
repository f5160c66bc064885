"""Batch BPE encoding that processes each shared word prefix only once.

Dropping the last token of an encoding gives the encoding of the remaining prefix. It is therefore
enough to track the last token of each prefix, which can be derived from the last tokens of shorter
prefixes. This state is maintained during a depth-first traversal of a trie of the words.
"""

import math
from collections.abc import Iterable, Iterator

from afterbell.llm.tokens.vocabulary import Vocabulary

# A node maps the first symbol of each edge to the edge's label and child node.
# The empty key stores the word that ends at this node.
Trie = dict[str, "tuple[str, Trie] | str"]


def build_trie(words: Iterable[str]) -> Trie:
    """Build a radix trie of the words, compressing each non-branching path into one edge."""
    root: Trie = {}
    for word in words:
        node, suffix = root, word
        while suffix:
            edge, child = node.setdefault(suffix[0], (suffix, {}))
            if not suffix.startswith(edge):
                prefix_len = 1
                while (
                    prefix_len < len(suffix) and suffix[prefix_len] == edge[prefix_len]
                ):
                    prefix_len += 1
                edge, child = edge[:prefix_len], {
                    edge[prefix_len]: (edge[prefix_len:], child)
                }
                node[suffix[0]] = edge, child
            node, suffix = child, suffix[len(edge) :]
        node[""] = word
    return root


class TrieEncoder:
    """Encodes byte-level words, with output identical to running BPE on each word separately."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ids = vocabulary.ids
        self._word_end = vocabulary.word_end
        self._lengths = [1] * vocabulary.size
        # Merge lookup: right token -> left token -> (rank, merged token).
        self._partners: dict[int, dict[int, tuple[int, int]]] = {}
        # Right spine of each token's merge tree, as (token, rank of the merge that consumes it).
        self._right_ends = [((token, math.inf),) for token in range(vocabulary.size)]
        for rank, (left, right, merged) in enumerate(vocabulary.merges):
            self._partners.setdefault(right, {})[left] = rank, merged
            self._lengths[merged] = self._lengths[left] + self._lengths[right]
            descendants = self._right_ends[right][:-1]
            self._right_ends[merged] = (*descendants, (right, rank), (merged, math.inf))

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield each distinct, non-empty word with its token IDs."""
        last_tokens: list[int] = []
        stack = [(0, "", build_trie(words))]
        while stack:
            depth, edge, node = stack.pop()
            del last_tokens[depth:]
            word = node.pop("", None)
            for symbol in edge[:-1]:
                last_tokens.append(self._last_token(last_tokens, symbol))
            if word:
                # The final symbol may have an end-of-word suffix, so it needs its own state.
                final_token = self._last_token(last_tokens, edge[-1] + self._word_end)
                yield word, self._trace_back(last_tokens, final_token)
            if edge and node:
                last_tokens.append(self._last_token(last_tokens, edge[-1]))
            stack += [(len(last_tokens), *branch) for branch in node.values()]

    def _last_token(self, last_tokens: list[int], symbol: str) -> int:
        """Return the last token of the current prefix after appending ``symbol``.

        The text to the left merges independently until its rightmost token merges with the new
        token. That happens if their merge ranks before the one that would otherwise consume it.
        """
        token = self._ids[symbol]
        length = len(last_tokens) + 1
        while (start := length - self._lengths[token]) and (
            merges := self._partners.get(token)
        ):
            for left, consumed_rank in self._right_ends[last_tokens[start - 1]]:
                merge = merges.get(left)
                if merge and merge[0] < consumed_rank:
                    token = merge[1]
                    break
            else:
                break
        return token

    def _trace_back(self, last_tokens: list[int], final_token: int) -> list[int]:
        tokens = [final_token]
        length = len(last_tokens) + 1
        while length := length - self._lengths[tokens[-1]]:
            tokens.append(last_tokens[length - 1])
        return tokens[::-1]
