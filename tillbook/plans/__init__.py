"""Jobs over a stored ledger folder: ``analytics`` and ``statements`` return
results, ``maintenance`` writes new table versions and appends, ``report``
builds per-user reports, ``io`` holds the writing helpers."""
