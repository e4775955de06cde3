"""One function per report or job over a data folder, and the reference SQL
that the tests compare them with (the *_sql modules)."""
