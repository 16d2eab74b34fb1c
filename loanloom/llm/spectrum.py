"""Compute the top eigenpairs of a covariance matrix by spectrum slicing (Parlett, "The Symmetric Eigenvalue Problem").

By Sylvester's law of inertia, the LDL^T factorization of a shifted matrix has as many positive pivots as the matrix has
eigenvalues above the shift. Bisection on that count isolates an eigenvalue, Rayleigh quotient iteration then converges
to it cubically, and two more counts verify that it has the requested index.
"""

from itertools import count

import numpy as np

EPSILON = np.finfo(float).eps

# Every iteration also bisects the bracket, so this limit is enough even if the Rayleigh shifts never help.
MAX_ITERATIONS = 100


class Spectrum:
    """Counts and computes the eigenvalues of a symmetric matrix whose norm is at most 1."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        self.tolerance = 4 * len(matrix) * EPSILON
        tridiagonal = _tridiagonalize(matrix)
        self._bands = list(
            zip(
                np.diag(tridiagonal).tolist(),
                [0.0, *(np.diag(tridiagonal, -1) ** 2).tolist()],
            )
        )

    def count_above(self, shift: float) -> int:
        """Count the eigenvalues above `shift`. In tridiagonal form, LDL^T takes linear time and needs no pivoting."""
        num_positive, pivot = 0, 1.0
        for diagonal, subdiagonal_squared in self._bands:
            pivot = (diagonal - shift - subdiagonal_squared / pivot) or -(EPSILON**2)
            num_positive += pivot > 0
        return num_positive

    def isolate(self, k: int) -> tuple[float, float]:
        """Bracket the k-th largest eigenvalue (1-based), excluding all others that are numerically distinct from it."""
        low, high = -2.0, 2.0
        while (
            high - low > self.tolerance
            and self.count_above(low) - self.count_above(high) > 1
        ):
            low, high = self._halve(k, low, high)
        return low, high

    def is_numbered(self, eigenvalue: float, k: int) -> bool:
        """Return whether the inertia counts confirm that `eigenvalue` is the k-th largest, within rounding error."""
        return (
            self.count_above(eigenvalue + 2 * self.tolerance)
            < k
            <= self.count_above(eigenvalue - 2 * self.tolerance)
        )

    def next_eigenpair(self, previous_vectors: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the next largest eigenpair, given the eigenvectors found so far as the rows of `previous_vectors`.

        The new eigenvector is orthogonal to the previous ones, even for repeated eigenvalues.
        """
        k = len(previous_vectors) + 1
        was_converged = False
        low, high = self.isolate(k)
        vector = np.random.default_rng(k).normal(size=len(self.matrix))
        shift = (low + high) / 2
        for _ in range(MAX_ITERATIONS):
            vector = _project_out(
                previous_vectors,
                _project_out(previous_vectors, self._solve(shift, vector)),
            )
            vector /= np.linalg.norm(vector)
            product = self.matrix @ vector
            eigenvalue = float(vector @ product)
            residual = np.linalg.norm(
                _project_out(previous_vectors, product - eigenvalue * vector)
            )
            is_converged = residual <= self.tolerance and self.is_numbered(
                eigenvalue, k
            )
            # One extra iteration after reaching the tolerance refines the vector to full precision.
            if is_converged and was_converged:
                return eigenvalue, vector * np.sign(vector[np.abs(vector).argmax()])
            low, high = self._halve(k, low, high)
            was_converged = is_converged
            shift = (
                eigenvalue
                if is_converged or low < eigenvalue < high
                else (low + high) / 2
            )
        raise ArithmeticError(f"eigenvalue {k} could not be certified")

    def _halve(self, k: int, low: float, high: float) -> tuple[float, float]:
        midpoint = (low + high) / 2
        return (midpoint, high) if self.count_above(midpoint) >= k else (low, midpoint)

    def _solve(self, shift: float, vector: np.ndarray) -> np.ndarray:
        """Run one step of inverse iteration, perturbing the shift if it makes the system singular."""
        for attempt in count():
            try:
                return np.linalg.solve(
                    self.matrix - (shift + attempt * EPSILON) * np.eye(len(vector)),
                    vector,
                )
            except np.linalg.LinAlgError:
                continue


def _project_out(basis: np.ndarray, vector: np.ndarray) -> np.ndarray:
    return vector - (basis @ vector) @ basis


def _tridiagonalize(matrix: np.ndarray) -> np.ndarray:
    """Reduce a symmetric matrix to tridiagonal form with Householder reflections, preserving its eigenvalues.

    Only the diagonal and subdiagonal of the result are valid.
    """
    reduced = matrix.copy()
    for column in range(len(matrix) - 2):
        reflector = reduced[column + 1 :, column].copy()
        submatrix = reduced[column + 1 :, column + 1 :]
        reduced[column + 1, column] = signed_norm = np.copysign(
            np.linalg.norm(reflector), reflector[0]
        )
        if abs(signed_norm) > EPSILON**2:
            reflector[0] += signed_norm
            reflector /= np.linalg.norm(reflector)
            product = submatrix @ reflector
            update = 2 * np.outer(
                reflector, product - (reflector @ product) * reflector
            )
            submatrix -= update + update.T
    return reduced


def leading_eigenpairs(
    covariance: np.ndarray, max_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `max_components` of the largest eigenvalues, in descending order, and their eigenvectors as rows.

    Each eigenvector has unit norm, and its largest-magnitude entry is positive. Eigenvalues that are numerically zero
    are omitted.
    """
    eigenvalues = []
    eigenvectors = np.zeros((0, len(covariance)))
    if scale := np.linalg.norm(covariance):
        spectrum = Spectrum(covariance / scale)
        for _ in range(
            min(max_components, spectrum.count_above(4 * spectrum.tolerance))
        ):
            eigenvalue, eigenvector = spectrum.next_eigenpair(eigenvectors)
            eigenvalues = [*eigenvalues, eigenvalue * scale]
            eigenvectors = np.vstack([eigenvectors, eigenvector])
    return np.array(eigenvalues), eigenvectors
