"""Incremental batch updates that apply new files, corrected files and revised weather without a full rebuild.

Every step is idempotent, and an interrupted run can be completed by rerunning it.
"""
