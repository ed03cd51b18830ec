from changescope.cli import main

raise SystemExit(main())
