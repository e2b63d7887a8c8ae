"""Best matches of many queries, kept while candidates stream past."""

from __future__ import annotations

import numpy as np

NO_ID = np.iinfo(np.int64).max


class Best:
    """The ``top`` best matches of each query so far, by falling score and rising id.

    Places not filled yet have the score ``lowest``, which no match may have, and no id.
    """

    def __init__(self, queries: int, top: int, lowest: int = 0):
        self.top, self.lowest = top, lowest
        self.scores, self.ids = np.full((queries, top), lowest, np.int64), np.full((queries, top), NO_ID)

    def add(self, query: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offers candidates, sorted by id, with a row of scores for each of ``query``."""
        order = np.argsort(-scores, axis=1, kind="stable")[:, : self.top]
        scores = np.concatenate([self.scores[query], np.take_along_axis(scores, order, 1)], axis=1)
        ids = np.concatenate([self.ids[query], ids[order]], axis=1)
        order = np.lexsort((ids, -scores))[:, : self.top]
        self.scores[query], self.ids[query] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, id and score of all matches."""
        query, place = np.nonzero(self.scores != self.lowest)
        return query, self.ids[query, place], self.scores[query, place]
