"""Structured Streaming jobs that maintain their results incrementally.

No job uses a watermark: late data is never dropped, and results do not depend on arrival order or batch boundaries.
Each job stores its checkpoints and tables in a single directory and resumes from it on restart.
"""
