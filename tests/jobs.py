"""Find a job function by name among the library's job modules."""

from __future__ import annotations

import importlib

MODULES = ["prodlens.plans.experiments", "prodlens.plans.product", "prodlens.plans.marketing",
           "prodlens.plans.app_study", "prodlens.plans.games", "prodlens.plans.calls",
           "prodlens.plans.etl", "prodlens.plans.reports", "prodlens.plans.alerts",
           "prodlens.plans.sql", "prodlens.streaming.jobs", "prodlens.streaming.alerts",
           "prodlens.streaming.visits"]


def job(name: str):
    for mod in MODULES:
        m = importlib.import_module(mod)
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
