from mailwake.cli import main

raise SystemExit(main())
