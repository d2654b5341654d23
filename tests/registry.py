"""Query name -> job function, found by name in the plan modules (each job is named after its query)."""

from stagemart.plans import audits, build, forecast, profiles, raw_log, snapshots, usage

MODULES = [forecast, audits, build, profiles, raw_log, snapshots, usage]


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
