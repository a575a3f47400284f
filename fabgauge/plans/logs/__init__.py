"""Jobs and reports over growing log sheets, which are re-read on every save."""
