"""Composed jobs: the Directory of derived frames and the runnable jobs."""
