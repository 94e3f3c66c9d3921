"""The command line programs: the two over files run; the loads' arguments are read and checked."""

from __future__ import annotations

import json

import pytest
from tidyload import programs


@pytest.mark.parametrize("argv", [[]])
def test_missing_arguments_end_a_program(argv):
    with pytest.raises(SystemExit):
        programs.main(argv)
