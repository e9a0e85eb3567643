"""``python -m widescore``: run a job from the command line."""

from widescore.cli import main

if __name__ == "__main__":
    main()
