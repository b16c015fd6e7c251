"""Structured Streaming jobs that keep the tables current as files land.

Every job reads a file source with an explicit schema and a checkpoint, so a
restart resumes where it stopped and no file is counted twice. Work that a
stream cannot express row by row (windows over a whole history, replacing a
day) runs in ``foreachBatch`` as ordinary batch jobs that are safe to replay.
"""
