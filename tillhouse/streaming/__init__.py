"""Streaming jobs that update tables incrementally as export files arrive.

An order's lines can arrive years apart and late data must not be dropped, so these streams use no
watermarks. Results do not depend on batch boundaries, arrival order or restarts.
"""
