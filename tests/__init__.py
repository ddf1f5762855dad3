"""Tests for the library. Set ``TEST_DATA_DIR`` to the folder that contains the sample datasets."""
