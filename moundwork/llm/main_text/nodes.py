"""Extract node features and decode model scores into a selection consistent with the tree."""

import numpy as np

from moundwork.llm.main_text.dom import HINT_GROUPS, TAG_GROUPS, Forest, Node


class NodeTable:
    """Columnar form of a forest for vectorized, level-by-level processing of all its pages."""

    def __init__(self, forest: Forest) -> None:
        self.columns = Node(*np.array(forest.nodes, np.int64).T)
        self.parent, depth = self.columns.parent, self.columns.depth
        self.page = (depth == 0).cumsum() - 1
        by_depth = np.argsort(depth, kind="stable")
        self.roots, *self.levels = np.split(by_depth, np.bincount(depth).cumsum()[:-1])

    def labels(self) -> np.ndarray:
        """Return whether each node of a labelled page is or contains main text."""
        return self._below(self.columns.is_main) > 0

    def features(self) -> np.ndarray:
        """Return one row per node with markup, ancestor, subtree density and sibling features."""
        nodes = self.columns
        tags = {name: nodes.group == index for index, name in enumerate(TAG_GROUPS)}
        hints = {
            name: nodes.hints >> bit & 1 > 0 for bit, name in enumerate(HINT_GROUPS)
        }
        boilerplate_hints = [
            mask for name, mask in hints.items() if name not in ("content", "header")
        ]
        flags = {
            "aside": np.any([tags["furniture"], *boilerplate_hints], axis=0),
            "form": tags["form"],
            "header": tags["header"] | hints["header"],
            "article": tags["article"],
            "content": hints["content"],
            "title": tags["title"],
        }
        node_flags = np.column_stack(list(flags.values()))
        ancestor_flag_counts = self._above(node_flags)
        subtree_flag_counts = self._below(node_flags)

        # An element containing the title is not boilerplate, regardless of its tag or hints.
        has_title = self._below(tags["title"]) > 0
        is_boilerplate = self._above((flags["aside"] | flags["form"]) & ~has_title) > 0
        content_chars = (nodes.chars - nodes.link_chars) * ~is_boilerplate
        paragraph_chars = content_chars * tags["paragraph"][self.parent]
        article_chars = content_chars * (self._above(tags["article"]) > 0)
        counts = [
            nodes.chars,
            nodes.link_chars,
            content_chars,
            paragraph_chars,
            article_chars,
            tags["text"],
        ]
        subtree_totals = self._below(np.column_stack(counts))
        (
            chars,
            link_chars,
            content_chars,
            paragraph_totals,
            article_totals,
            text_counts,
        ) = subtree_totals.T

        root = self.roots[self.page]
        density = np.column_stack(
            [
                _ratio(link_chars, chars),
                _ratio(chars, text_counts),
                _ratio(content_chars, chars),
                _ratio(paragraph_totals, chars),
                _ratio(content_chars, content_chars[root]),
                _ratio(article_totals, article_totals[root]),
                has_title,
                nodes.group,
            ]
        )
        # A text node is usually the only one in its element; if so, use that element's context.
        is_only_text = tags["text"] & (text_counts[self.parent] == 1)
        block = np.where(is_only_text, self.parent, np.arange(len(chars)))
        return np.column_stack(
            [
                nodes.depth,
                chars,
                text_counts,
                is_boilerplate,
                article_totals[root] > 0,
                has_title[root],
                tags["text"],
                *hints.values(),
                ancestor_flag_counts,
                subtree_flag_counts,
                density[block],
                density[self.parent[block]],
                self._siblings(chars, _ratio(link_chars, chars), has_title)[block],
            ]
        ).astype(np.float32)

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """Return a mask of the most likely node selection that satisfies the tree constraints.

        A selected node needs a selected parent, and a selected element needs a selected child.
        High-scoring paragraphs can therefore outweigh a low-scoring container, while a clearly
        identified sidebar is dropped along with its text.
        """
        gain = log_odds.astype(np.float64)
        best_child_gain = np.where(self.columns.chars > 0, 0.0, -np.inf)
        for level in reversed(self.levels):
            gain[level] += np.minimum(best_child_gain[level], 0)
            np.add.at(gain, self.parent[level], np.maximum(gain[level], 0))
            np.maximum.at(best_child_gain, self.parent[level], gain[level])
        gain[self.roots] += np.minimum(best_child_gain[self.roots], 0)

        selected = gain > 0
        for level in self.levels:
            parents = self.parent[level]
            selected[level] = selected[parents] & (
                selected[level] | (gain[level] == best_child_gain[parents])
            )
        return selected

    def _below(self, values: np.ndarray) -> np.ndarray:
        """Sum values over each node and its descendants."""
        sums = values.astype(np.float64)
        for level in reversed(self.levels):
            parents = self.parent[level]
            group_starts = np.diff(parents, prepend=-1).nonzero()[0]
            sums[parents[group_starts]] += np.add.reduceat(sums[level], group_starts)
        return sums

    def _above(self, values: np.ndarray) -> np.ndarray:
        """Sum values over each node and its ancestors."""
        sums = values.astype(np.float64)
        for level in self.levels:
            sums[level] += sums[self.parent[level]]
        return sums

    def _siblings(
        self, chars: np.ndarray, link_density: np.ndarray, has_title: np.ndarray
    ) -> np.ndarray:
        """Return each node's position and text share among siblings, plus neighbour features."""
        order = np.concatenate([self.roots, *self.levels])
        group_key = np.where(self.columns.depth > 0, self.parent, -1 - self.page)[order]
        is_first = np.append(True, group_key[1:] != group_key[:-1])
        group_id = is_first.cumsum() - 1
        group_start = is_first.nonzero()[0][group_id]
        group_size = np.bincount(group_id)[group_id]
        prior_titles = has_title[order].cumsum() - has_title[order]

        stats = np.column_stack([chars, link_density, self.columns.group])[order]
        prev_stats = np.where(is_first[:, None], -1, np.roll(stats, 1, axis=0))
        next_stats = np.where(
            np.roll(is_first, -1)[:, None], -1, np.roll(stats, -1, axis=0)
        )
        position = (np.arange(len(order)) - group_start) / group_size
        text_share = _ratio(chars, chars[self.parent])[order]
        features = np.column_stack(
            [
                group_size,
                position,
                text_share,
                prior_titles > prior_titles[group_start],
                prev_stats,
                next_stats,
            ]
        )
        return features[np.argsort(order)]


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
