"""Maximum likelihood estimation on Spark.

The log-likelihood and its derivatives are sums over customers, so each Newton step needs a single
aggregation. Only parameters and aggregates move between the driver and executors, and independent
fits (markets, cutoffs, penalizers) share each pass over the data.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, covar_pop, expr, get, inline, lit

from tillwise.functions.literals import nested_literal
from tillwise.models.newton import Derivatives, FitError, Minimum, minimise

# A parameter above or below its unit scale by this factor is diverging: no positive minimiser exists.
DIVERGENCE_BOUND = 1e6

# A fit converges when the next step's relative change in every parameter is within roughly this tolerance.
TOLERANCE = 3e-5

# A sample ID and the candidate parameter values to evaluate on that sample.
Trial = tuple[int, np.ndarray]


@dataclass(frozen=True)
class RowLikelihood:
    """Per-row log-likelihood, defined as SQL expressions over the input columns and `parameters`.

    Each entry in `terms` may reference earlier ones. Omitted Hessian entries are zero.
    """

    parameters: tuple[str, ...]
    terms: Mapping[str, str]
    value: str
    gradient: Mapping[str, str]
    hessian: Mapping[tuple[str, str], str]

    def with_terms(self, df: DataFrame, trials: Sequence[Trial]) -> DataFrame:
        """Explode each row into one per `trial` of its `sample`, adding the parameter and term columns."""
        trials_by_sample = [
            [] for _ in range(max(sample_id for sample_id, _ in trials) + 1)
        ]
        for trial_id, (sample_id, values) in enumerate(trials):
            trials_by_sample[sample_id].append(
                {"trial": trial_id, **dict(zip(self.parameters, values, strict=True))}
            )
        fields_ddl = ", ".join(f"{name}: double" for name in self.parameters)
        sample_trials = get(
            nested_literal(
                trials_by_sample, f"array<array<struct<trial: int, {fields_ddl}>>>"
            ),
            "sample",
        )
        terms = (f"{sql} as {name}" for name, sql in self.terms.items())
        return df.select("*", inline(sample_trials)).selectExpr("*", *terms)

    def sum_over(
        self, df: DataFrame, trials: Sequence[Trial], weight: str = "1"
    ) -> list[Derivatives]:
        """Sum the weighted log-likelihood and derivatives over each trial's sample in a single Spark job."""
        summands = [
            self.value,
            *(self.gradient[name] for name in self.parameters),
            *self.hessian.values(),
        ]
        sums_sql = ", ".join(f"sum({weight} * ({sql}))" for sql in summands)
        sums = (
            self.with_terms(df, trials).groupBy("trial").agg(expr(f"array({sums_sql})"))
        )
        return [
            self._unpack(np.array(values, dtype=float))
            for _, values in sorted(sums.collect())
        ]

    def _unpack(self, sums: np.ndarray) -> Derivatives:
        size = len(self.parameters)
        hessian = np.zeros((size, size))
        for names, total in zip(self.hessian, sums[size + 1 :], strict=True):
            row, column = map(self.parameters.index, names)
            hessian[row, column] = hessian[column, row] = total
        return Derivatives(sums[0], sums[1 : size + 1], hessian)


class FitProblem(NamedTuple):
    """The sample ID and penalizer that define a single fit."""

    sample: int
    penalizer: float


class PenalisedFit(NamedTuple):
    """Fitted parameters with the penalizer, customer count and final objective value."""

    parameters: tuple[float, ...]
    penalizer: float
    customers: int
    objective: float


class ParameterEstimate(NamedTuple):
    """Fitted parameters and the sampling covariance of their logarithms."""

    parameters: tuple[float, ...]
    log_covariance: np.ndarray


class SampleStats(NamedTuple):
    """A sample's customer count per purchase frequency, and its maximum tenure.

    Frequency counts calendar days, so the histogram stays small regardless of the number of customers.
    """

    frequencies: np.ndarray
    weights: np.ndarray
    longest_tenure: float

    @property
    def customers(self) -> int:
        return int(self.weights.sum())


class PenalisedLikelihood(ABC):
    """Minimises the mean negative log-likelihood plus an L2 penalty, penalizer * sum(parameter^2), per sample.

    Spark aggregates `row_likelihood`. Spark has no gamma functions, but the terms that need them depend
    only on frequency, so `frequency_terms` computes them from the sample's frequency histogram.
    """

    description: str
    columns: tuple[str, ...]
    row_likelihood: RowLikelihood
    start: tuple[float, ...]

    def __init__(self, customers: DataFrame, sample: Column | None = None) -> None:
        """Prepare customers for fitting. `sample` assigns a zero-based ID to each independently fitted group."""
        with_sample_id = customers.withColumn(
            "sample", lit(0) if sample is None else sample
        )
        self.rows = with_sample_id.select("sample", *self.columns)
        histograms = defaultdict(list)
        frequency_stats = with_sample_id.groupBy("sample", "frequency").agg(
            count("*"), F.max("customer_tenure_days")
        )
        for sample_id, *stats in sorted(frequency_stats.collect()):
            histograms[sample_id].append(stats)
        self.samples = {}
        for sample_id, stats in histograms.items():
            frequencies, weights, tenures = np.array(stats, dtype=float).T
            self.samples[sample_id] = SampleStats(frequencies, weights, tenures.max())

    @abstractmethod
    def frequency_terms(
        self, sample: SampleStats, parameters: np.ndarray
    ) -> Derivatives:
        """Compute the sample's log-likelihood terms that `row_likelihood` omits."""

    def units(self, sample: SampleStats) -> np.ndarray:
        """Return the scale used to normalise each parameter before applying the penalty."""
        return np.ones(len(self.start))

    def fit_each(
        self, problems: Sequence[FitProblem], may_give_up: bool = False
    ) -> dict[FitProblem, PenalisedFit | None]:
        """Fit all problems in one batch, returning None for those with no positive minimiser. See `minimise`."""
        initial_points = dict.fromkeys(problems, np.log(self.start))
        minima = minimise(
            self._objectives,
            initial_points,
            TOLERANCE,
            math.log(DIVERGENCE_BOUND),
            may_give_up,
        )
        return {
            problem: minimum and self._as_fit(problem, minimum)
            for problem, minimum in minima.items()
        }

    def fit_samples(self, penalizers: Sequence[float]) -> dict[int, PenalisedFit]:
        """Fit each sample with the first penalizer that converges, raising `FitError` if none does."""
        self._require_customers()
        fits = {}
        for penalizer in penalizers:
            problems = [
                FitProblem(sample_id, penalizer)
                for sample_id in self.samples
                if sample_id not in fits
            ]
            attempts = self.fit_each(problems, may_give_up=True)
            fits |= {problem.sample: fit for problem, fit in attempts.items() if fit}
        if len(fits) < len(self.samples):
            raise FitError(
                f"the {self.description} does not converge with any penalizer in {list(penalizers)}"
            )
        return fits

    def fit(self, penalizers: Sequence[float]) -> PenalisedFit:
        """Fit a single sample with the first penalizer that converges. See `fit_samples`."""
        return self.fit_samples(penalizers)[0]

    def fit_with_each(self, penalizers: Sequence[float]) -> list[PenalisedFit]:
        """Fit a single sample once per penalizer, or fail if any of them does not converge."""
        self._require_customers()
        problems = [FitProblem(0, penalizer) for penalizer in penalizers]
        fits = self.fit_each(problems)
        failed = [problem.penalizer for problem in problems if fits[problem] is None]
        if failed:
            raise FitError(
                f"the {self.description} does not converge with penalizers {failed}"
            )
        return [fits[problem] for problem in problems]

    def estimate(self, penalizers: Sequence[float]) -> ParameterEstimate:
        """Run `fit` and compute the sandwich covariance, which is valid under penalisation and misspecification."""
        fit = self.fit(penalizers)
        sample = self.samples[0]
        parameters = np.array(fit.parameters)
        (objective,) = self._objectives(
            {FitProblem(0, fit.penalizer): np.log(parameters / self.units(sample))}
        )
        inverse_hessian = np.linalg.inv(objective.hessian)
        gradient_cov = self._gradient_covariance(sample, parameters) * np.outer(
            parameters, parameters
        )
        return ParameterEstimate(
            fit.parameters,
            inverse_hessian @ gradient_cov @ inverse_hessian / sample.customers,
        )

    def _gradient_covariance(
        self, sample: SampleStats, parameters: np.ndarray
    ) -> np.ndarray:
        """Compute the covariance matrix of the per-customer log-likelihood gradients."""
        frequency_gradients = np.zeros(
            (int(sample.frequencies.max()) + 1, len(parameters))
        )
        for frequency in sample.frequencies:
            single_customer = SampleStats(
                np.array([frequency]), np.ones(1), sample.longest_tenure
            )
            frequency_gradients[int(frequency)] = self.frequency_terms(
                single_customer, parameters
            ).gradient
        frequency_gradient = nested_literal(
            frequency_gradients.tolist(), "array<array<double>>"
        )[col("frequency")]
        likelihood = self.row_likelihood
        partials = [
            expr(likelihood.gradient[name]) + frequency_gradient[index]
            for index, name in enumerate(likelihood.parameters)
        ]
        df = likelihood.with_terms(self.rows, [(0, parameters)])
        covariances = df.agg(
            *(covar_pop(left, right) for left in partials for right in partials)
        ).first()
        return np.reshape(list(covariances), (len(partials), len(partials)))

    def _require_customers(self) -> None:
        if not self.samples:
            raise FitError(f"there are no customers to fit the {self.description} to")
        if not all(sample.frequencies.any() for sample in self.samples.values()):
            raise FitError(
                f"the {self.description} does not converge without customers who bought again"
            )

    def _parameters(self, problem: FitProblem, point: np.ndarray) -> np.ndarray:
        """Convert a point in normalised log space to model parameters. Optimising in log space keeps them positive."""
        return np.exp(point) * self.units(self.samples[problem.sample])

    def _objectives(self, points: Mapping[FitProblem, np.ndarray]) -> list[Derivatives]:
        trials = [
            (problem.sample, self._parameters(problem, point))
            for problem, point in points.items()
        ]
        objectives = []
        for (problem, point), sums in zip(
            points.items(), self.row_likelihood.sum_over(self.rows, trials), strict=True
        ):
            sample = self.samples[problem.sample]
            parameters = self._parameters(problem, point)
            log_likelihood = sums.plus(
                self.frequency_terms(sample, parameters)
            ).in_logs(parameters)
            l2_terms = problem.penalizer * np.exp(2 * point)
            penalty = Derivatives(l2_terms.sum(), 2 * l2_terms, np.diag(4 * l2_terms))
            objectives.append(log_likelihood.times(-1 / sample.customers).plus(penalty))
        return objectives

    def _as_fit(self, problem: FitProblem, minimum: Minimum) -> PenalisedFit:
        parameters = tuple(self._parameters(problem, minimum.point).tolist())
        customer_count = self.samples[problem.sample].customers
        return PenalisedFit(
            parameters,
            problem.penalizer,
            customer_count,
            float(minimum.objective.value),
        )
