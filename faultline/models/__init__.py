"""Models trained on the equipment log and the raw log lines.

Each model is trained on data before a cutoff and applied to data after it, so its output can be
evaluated against actual outcomes.
"""
