"""The live downsampling job on Structured Streaming."""
