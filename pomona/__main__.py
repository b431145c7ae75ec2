"""``python -m pomona <job> --root ... --out ...``: see :mod:`pomona.cli`."""

from pomona.cli import main

main()
