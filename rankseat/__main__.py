from rankseat.cli import main

raise SystemExit(main())
