"""IVF-PQ: an inverted file with product-quantised residuals (Jégou, Douze and Schmid, 2011)."""

from dataclasses import dataclass

import numpy as np

_CODEBOOK_SIZE = 256
_POINTS_PER_CENTRE = 32
_LLOYD_STEPS = 8
_CALIBRATION_PAIRS = 4096
_DISTANCE_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class Quantiser:
    """Coarse ``centres``, one codebook per residual subspace, and the number of lists to probe."""

    centres: np.ndarray
    codebooks: tuple[np.ndarray, ...]
    n_probes: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_lists: int,
        n_subspaces: int,
        threshold: float,
        recall: float,
    ) -> "Quantiser":
        """Train on unit vectors and tune ``n_probes`` for ``recall`` at cosine ``threshold``."""
        rng = np.random.default_rng(0)
        # Centres are biased towards their training vectors, so calibrate probes on held-out ones.
        train = sample[len(sample) // 3 :]
        holdout = sample[: len(sample) // 3 + 1]
        centres = _fit_k_means(train, n_lists, rng)
        residuals = sample - centres[_find_nearest_centres(sample, centres)[:, 0]]
        subvectors = np.array_split(
            residuals, min(n_subspaces, sample.shape[1]), axis=1
        )
        codebooks = tuple(
            _fit_k_means(subvector, _CODEBOOK_SIZE, rng) for subvector in subvectors
        )
        return cls(
            centres,
            codebooks,
            _estimate_n_probes(holdout, centres, threshold, recall, rng),
        )

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Zero-pad or truncate vectors to the index dimension. Distances never increase."""
        n_dims = self.centres.shape[1]
        return np.pad(
            vectors[:, :n_dims], ((0, 0), (0, max(0, n_dims - vectors.shape[1])))
        )

    def probes(self, points: np.ndarray) -> np.ndarray:
        """Return the inverted lists to probe for each point. The point is stored in the first."""
        return _find_nearest_centres(points, self.centres, self.n_probes)

    def encode(
        self, points: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's PQ code within its list, and its reconstruction error."""
        subvectors = np.array_split(
            points - self.centres[list_ids], len(self.codebooks), axis=1
        )
        codes, squared_error = [], 0
        for subvector, codebook in zip(subvectors, self.codebooks, strict=True):
            codes.append(_find_nearest_centres(subvector, codebook)[:, 0])
            squared_error += np.square(subvector - codebook[codes[-1]]).sum(axis=1)
        return np.column_stack(codes).astype(np.uint8), np.sqrt(squared_error)

    def squared_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from a list's codes (rows) to unquantised queries (columns).

        Uses asymmetric distance computation, with one lookup table per subspace.
        """
        subvectors = np.array_split(
            queries - self.centres[list_id], len(self.codebooks), axis=1
        )
        distances = np.zeros((len(codes), len(queries)), np.float32)
        for subvector, codebook, code in zip(
            subvectors, self.codebooks, codes.T, strict=True
        ):
            distances += (
                _squared_distances(codebook, subvector)
                .astype(np.float32)
                .take(code, axis=0)
            )
        return distances


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_norms = np.square(left).sum(axis=1)[:, None] + np.square(right).sum(axis=1)
    return squared_norms - 2 * left @ right.T


def _find_nearest_centres(
    points: np.ndarray, centres: np.ndarray, n: int = 1
) -> np.ndarray:
    """Return the indices of each point's ``n`` nearest centres, nearest first."""
    batch_size = max(1, _DISTANCE_BATCH_SIZE // len(centres))
    nearest = np.empty((len(points), n), np.int32)
    for start in range(0, len(points), batch_size):
        distances = _squared_distances(points[start : start + batch_size], centres)
        order = (
            distances.argmin(axis=1)[:, None] if n == 1 else distances.argsort(axis=1)
        )
        nearest[start : start + batch_size] = order[:, :n]
    return nearest


def _fit_k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    points = rng.permutation(points)[: k * _POINTS_PER_CENTRE]
    centres = points[:k].copy()
    for _ in range(_LLOYD_STEPS):
        labels = _find_nearest_centres(points, centres)[:, 0]
        sums = np.zeros_like(centres)
        counts = np.bincount(labels, minlength=len(centres))
        np.add.at(sums, labels, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _estimate_n_probes(
    sample: np.ndarray,
    centres: np.ndarray,
    threshold: float,
    recall: float,
    rng: np.random.Generator,
) -> int:
    """Estimate the probes needed to reach ``recall`` on pairs at cosine similarity ``threshold``.

    The sample may contain no near duplicates, so synthetic queries are built by rotating sampled
    vectors by the largest angle that still matches, then ranking each original vector's list.
    Each vector is rotated towards another sampled one, because list assignments change along the
    directions in which the data varies.
    """
    points, targets = sample[rng.integers(len(sample), size=(2, _CALIBRATION_PAIRS))]
    targets = targets + 1e-3 * rng.standard_normal(targets.shape)
    orthogonal = targets - (targets * points).sum(axis=1, keepdims=True) * points
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    rotated = threshold * points + np.sqrt(1 - threshold**2) * orthogonal
    half_squared_norms = np.square(centres).sum(axis=1) / 2
    ranks = []
    for query, list_id in zip(
        rotated, _find_nearest_centres(points, centres)[:, 0], strict=True
    ):
        distance_scores = half_squared_norms - centres @ query
        ranks.append(np.count_nonzero(distance_scores <= distance_scores[list_id]))
    return int(np.quantile(ranks, recall, method="higher"))
