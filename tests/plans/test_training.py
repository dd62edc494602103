import pytest

from tests.support import CUTOFF, MODEL, days_before_cutoff, get_file_mtimes, purchases
from tillwise.models.newton import FitError
from tillwise.plans.training import retrain_on_alert, train
from tillwise.sources.model_store import ModelStore, NoModelError, get_current_model


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path))


@pytest.fixture
def one_time_buyers(spark):
    """Return purchases with no repeat customers, so fitting fails. Identical post-cutoff spend triggers drift."""
    pre_cutoff_rows = [
        {
            "customer_id": f"a{n}",
            "invoicedate": days_before_cutoff(9 * n),
            "quantity": n,
        }
        for n in range(1, 30)
    ]
    post_cutoff_rows = [
        {"customer_id": f"b{n}", "invoicedate": days_before_cutoff(-300), "quantity": 2}
        for n in range(60)
    ]
    return purchases(spark, *pre_cutoff_rows, *post_cutoff_rows)


def test_model_versions_increment_and_round_trip_at_full_precision(store):
    with pytest.raises(NoModelError):
        get_current_model(store.versions())
    new_model = MODEL._replace(purchase=MODEL.purchase._replace(r=0.1 + 0.2))
    assert [store.save(MODEL, {}), store.save(new_model, {})] == [1, 2]
    assert get_current_model(store.versions()) == new_model
    assert get_current_model(store.versions().filter("model_id = 1")) == MODEL


def test_model_version_is_saved_with_fit_diagnostics(spark, finished_run, small):
    store = ModelStore(spark, f"{finished_run}/models")
    fit_summary = store.evidence(1, "fit").first()
    independence_check = store.evidence(1, "independence_check").first()
    assert (fit_summary.cutoff, fit_summary.customers) == (
        CUTOFF,
        len(small.rows("customer_features")),
    )
    assert (
        fit_summary.purchase_penalizer,
        fit_summary.spend_penalizer,
        fit_summary.inactivity_days,
    ) == (0.05, 0.01, [30, 60, 90])
    assert independence_check.repeat_customers == fit_summary.repeat_customers


def test_failed_fit_writes_no_files(store, tmp_path, one_time_buyers):
    with pytest.raises(FitError):
        train(one_time_buyers, store, CUTOFF)
    assert not get_file_mtimes(tmp_path)


def test_failed_retraining_keeps_current_model(store, one_time_buyers):
    store.save(MODEL, {})
    assert retrain_on_alert(one_time_buyers, store) == ("ALERT", False)
    assert get_current_model(store.versions()) == MODEL


def test_skips_retraining_without_drift_alert(spark, store, tmp_path):
    store.save(MODEL, {})
    mtimes_before = get_file_mtimes(tmp_path)
    assert retrain_on_alert(purchases(spark), store) == ("HEALTHY", False)
    assert get_file_mtimes(tmp_path) == mtimes_before
